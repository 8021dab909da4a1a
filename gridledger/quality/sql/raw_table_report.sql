WITH all_rows (source_name, whole, row_key, measure) AS (
    SELECT 'generation_raw', to_json(t), json_array(datetime, production_type, bidding_zone),
           actual_generation_mw
    FROM generation_raw t
    UNION ALL
    SELECT 'prices_raw', to_json(t), json_array(datetime, bidding_zone), price_eur_mwh
    FROM prices_raw t
    UNION ALL
    SELECT 'fx_rates_raw', to_json(t), json_array(rate_date, base, quote), rate FROM fx_rates_raw t
    UNION ALL
    SELECT 'ipi_raw', to_json(t), json_array(nace_code, period), calendar_adj FROM ipi_raw t
), per_key AS (
    SELECT source_name, count(*) AS n, count(DISTINCT whole) AS variants,
           count(DISTINCT [measure]) AS measures, count(*) - count(measure) AS missing
    FROM all_rows
    GROUP BY source_name, row_key
)
SELECT source_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(variants), 0)::BIGINT AS distinct_rows, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (measures > 1) AS conflicting_keys,
       coalesce(sum(missing), 0)::BIGINT AS null_measures
FROM unnest(['generation_raw', 'prices_raw', 'fx_rates_raw', 'ipi_raw']) AS sources (source_name)
LEFT JOIN per_key USING (source_name)
GROUP BY source_name
