-- uses: current_prices
SELECT bidding_zone, month, date_trunc('hour', datetime) AS hour_start,
       round(avg(price_eur_mwh), 6) AS price_eur_mwh
FROM current_prices
GROUP BY ALL
