WITH documents AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body
    FROM fx_feed
), listed AS (
    SELECT * EXCLUDE (body), coalesce(json_type(body), 'NULL') AS shape,
           CASE json_type(body)
               WHEN 'ARRAY' THEN json_extract(body, '$[*]')
               WHEN 'OBJECT' THEN [body::JSON]
               ELSE [NULL::JSON]
           END AS records
    FROM documents
), records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS n
    FROM listed
)
SELECT response_id, endpoint, fetched_at, shape, base AS asked_base, quote AS asked_quote,
       CASE WHEN shape IN ('ARRAY', 'OBJECT') THEN n ELSE 0 END::INT AS record_no,
       CASE WHEN regexp_full_match(record ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(record ->> 'date' AS DATE) END AS rate_date,
       CASE WHEN json_type(record, '$.base') = 'VARCHAR' THEN record ->> 'base' END AS base,
       CASE WHEN json_type(record, '$.quote') = 'VARCHAR' THEN record ->> 'quote' END AS quote,
       CASE WHEN json_type(record, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN (record ->> 'rate')::DOUBLE END AS rate
FROM records
