WITH sources (source_name, last_loaded_at, warn_after_days, error_after_days) AS (
    SELECT 'generation_raw', max(ingested_at), 1, 2 FROM generation_raw
    UNION ALL SELECT 'prices_raw', max(ingested_at), 1, 2 FROM prices_raw
    UNION ALL SELECT 'fx_rates_raw', max(ingested_at), 4, 8 FROM fx_rates_raw
    UNION ALL SELECT 'ipi_raw', max(ingested_at), 4, 8 FROM ipi_raw
)
SELECT source_name, last_loaded_at,
       epoch(TIMESTAMPTZ '2024-10-29 18:00:00+00' - last_loaded_at) / 3600 AS age_hours,
       warn_after_days, error_after_days,
       CASE
           WHEN age_hours IS NULL OR age_hours > 24 * error_after_days THEN 'error'
           WHEN age_hours > 24 * warn_after_days THEN 'warn'
           ELSE 'pass'
       END AS status
FROM sources
