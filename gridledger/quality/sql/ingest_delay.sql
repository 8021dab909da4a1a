WITH readings AS (
    SELECT bidding_zone, datetime,
           (epoch_us(min(ingested_at)) - epoch_us(datetime)) / 3.6e9 AS delay,
           count(DISTINCT ingested_at) AS loads
    FROM generation_raw
    GROUP BY datetime, production_type, bidding_zone
)
SELECT bidding_zone, date_trunc('month', datetime)::DATE AS month, count(*) AS reading_count,
       quantile_cont(delay, 0.5) AS median_delay_hours,
       quantile_cont(delay, 0.95) AS p95_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (delay > 72) AS late_readings,
       count(*) FILTER (loads > 1) AS reloaded_readings
FROM readings
GROUP BY ALL
