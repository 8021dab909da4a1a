-- uses: hourly_prices
WITH negative AS (
    SELECT *,
           epoch(hour_start) / 3600
               - row_number() OVER (PARTITION BY bidding_zone ORDER BY hour_start)
               AS episode
    FROM hourly_prices
    WHERE price_eur_mwh < 0
)
SELECT bidding_zone, min(hour_start) AS episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*) AS hour_count,
       min(price_eur_mwh) AS min_price_eur, avg(price_eur_mwh) AS avg_price_eur
FROM negative
GROUP BY bidding_zone, episode
