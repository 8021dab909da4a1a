-- uses: current_readings, current_prices, sek_rates
WITH rates AS (
    SELECT rate_date, first(rate ORDER BY rate_ingested_at DESC, rate DESC NULLS LAST) AS last_rate
    FROM sek_rates
    GROUP BY rate_date
), priced AS (
    SELECT month, bidding_zone, price_eur_mwh * coalesce(last_rate, 10.8) AS price
    FROM current_readings
    JOIN current_prices USING (datetime, bidding_zone)
    LEFT JOIN rates ON rate_date = datetime::DATE
), levels AS (
    SELECT month, bidding_zone, avg(price) AS mean, quantile_cont(price, 0.3) AS off_peak
    FROM priced
    WHERE month >= '2019-01-01' AND price <> 0
    GROUP BY month, bidding_zone
    HAVING count(*) > 100
)
SELECT month, bidding_zone AS bidding_zone_id, round(1000 * mean, 2) AS avg_cost_per_gwh,
       round(1000 * off_peak, 2) AS optimized_cost_per_gwh,
       round(100 * (mean - off_peak) / nullif(mean, 0), 1) AS cost_saving_percentage
FROM levels
