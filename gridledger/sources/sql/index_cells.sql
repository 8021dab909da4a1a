WITH documents AS (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS records
    FROM (SELECT DISTINCT * FROM ipi_feed)
), records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           generate_subscripts(records, 1)::INT AS record_no
    FROM documents
), cells AS (
    SELECT * EXCLUDE (record), record ->> '$.key[0]' AS nace_code, record ->> '$.key[1]' AS period,
           unnest(['calendar_adj', 'not_adj', 'season_adj', 'trend', 'mom_pct', 'yoy_pct'])
               AS measure,
           unnest(json_extract_string(record, '$.values[*]')[:6]) AS cell
    FROM records
)
SELECT *,
       CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           THEN try_cast(trim(cell) AS DOUBLE) END AS measure_value
FROM cells
