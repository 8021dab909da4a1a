-- uses: reported_prices
SELECT count(*) AS price_count, max(price) AS max_price_sek, avg(price) AS avg_price_sek,
       min(price) AS min_price_sek, stddev_samp(price) AS stddev_price_sek,
       100 * stddev_price_sek / nullif(avg_price_sek, 0) AS volatility_pct
FROM reported_prices
