WITH loads AS (
    SELECT datetime, production_type, bidding_zone, ingested_at, max(actual_generation_mw) AS mw
    FROM generation_raw
    GROUP BY ALL
), versions AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY datetime, production_type, bidding_zone ORDER BY ingested_at)
    QUALIFY row_number() OVER w = 1 OR mw IS DISTINCT FROM lag(mw) OVER w
)
SELECT datetime, production_type, bidding_zone, (row_number() OVER v)::INT AS version_no,
       mw AS actual_generation_mw, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
WINDOW v AS (PARTITION BY datetime, production_type, bidding_zone ORDER BY ingested_at)
