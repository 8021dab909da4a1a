-- uses: market_daily_ingest, fx_decode, ipi_new_period_sensor, source_freshness, model_tests
WITH clock (checked_at) AS (
    SELECT TIMESTAMPTZ '2024-10-29 18:00:00+00'
), incidents (source, problem, severity, occurred_at, affected) AS (
    SELECT if(dataset = 'prices', 'price_feed', 'generation_feed'),
           if(status = 'failed', 'empty_run', 'silent_zone'),
           if(status = 'failed', 'error', 'warn'), run_at, zones_empty
    FROM market_daily_ingest WHERE zones_empty > 0
    UNION ALL
    SELECT 'fx_feed', status, 'warn', fetched_at, 1
    FROM fx_decode JOIN (SELECT DISTINCT response_id, fetched_at FROM fx_feed) USING (response_id)
    WHERE status <> 'ok'
    UNION ALL
    SELECT 'ipi_feed', 'unreadable', 'warn', fetched_at, 1
    FROM (SELECT DISTINCT * FROM ipi_feed) WHERE json_valid(body) IS NOT TRUE
    UNION ALL
    SELECT 'ipi_metadata', 'no_period', 'warn', polled_at, 1
    FROM ipi_new_period_sensor WHERE outcome = 'error'
    UNION ALL
    SELECT source_name, 'stale', status, (FROM clock), 1
    FROM source_freshness WHERE status <> 'pass'
    UNION ALL
    SELECT 'ipi_raw', test_name, 'error', (FROM clock), failures FROM model_tests WHERE failures > 0
)
SELECT source, problem, severity, timezone('Europe/Stockholm', occurred_at)::DATE AS local_day,
       sum(affected)::BIGINT AS affected, (FROM clock) AS raised_at
FROM incidents
GROUP BY source, problem, severity, local_day
