-- uses: hourly_prices
SELECT bidding_zone, hour_start, price_eur_mwh, count(*) OVER w AS history_hours,
       CASE WHEN history_hours >= 24 THEN avg(price_eur_mwh) OVER w END AS avg_price_eur,
       CASE WHEN history_hours >= 24 THEN stddev_samp(price_eur_mwh) OVER w END AS stddev_price_eur,
       coalesce(price_eur_mwh - avg_price_eur - 3 * stddev_price_eur > 1e-6, false) AS is_spike
FROM hourly_prices
WINDOW w AS (
    PARTITION BY bidding_zone ORDER BY hour_start
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
