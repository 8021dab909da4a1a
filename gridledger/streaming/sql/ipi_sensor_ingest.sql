-- uses: ipi_new_period_sensor, published_index_rows
WITH picked AS (
    SELECT (SELECT max(published_at) FROM ipi_feed WHERE published_at <= polled_at) AS published_at
    FROM ipi_new_period_sensor
    WHERE outcome = 'run'
), loaded AS (FROM published_index_rows SEMI JOIN picked USING (published_at))
SELECT * EXCLUDE (published_at)
FROM (FROM ipi_raw UNION ALL BY NAME FROM loaded) r
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT period, published_at FROM loaded) later
    WHERE later.period = r.period AND later.published_at > coalesce(r.published_at, '-infinity')
)
