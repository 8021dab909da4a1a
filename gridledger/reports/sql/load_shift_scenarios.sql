-- uses: reported_prices
WITH by_hour AS (
    SELECT bidding_zone_id AS bidding_zone, month, avg(price) AS price
    FROM reported_prices
    WHERE price <> 0
    GROUP BY bidding_zone_id, month, date_trunc('hour', datetime)
), by_month AS (
    SELECT bidding_zone, month, unnest([10, 20, 30, 40, 50]) AS flexible_pct,
           count(*) AS hour_count,
           avg(price) AS mean, quantile_cont(price, 0.3) AS off_peak
    FROM by_hour
    GROUP BY bidding_zone, month
)
SELECT * EXCLUDE (mean, off_peak), 1000 * mean AS standard_cost_per_gwh,
       10 * ((100 - flexible_pct) * mean + flexible_pct * off_peak) AS shifted_cost_per_gwh,
       shifted_cost_per_gwh / nullif(standard_cost_per_gwh, 0) AS cost_ratio
FROM by_month
