WITH listed (field_name, code) AS (
    SELECT 'bidding_zone', bidding_zone FROM bidding_zones
    UNION ALL SELECT 'production_type', production_type FROM production_types
), used AS (
    SELECT field_name, raw_value, count(*) AS row_count, min(datetime) AS first_seen,
           max(datetime) AS last_seen
    FROM generation_raw UNPIVOT (raw_value FOR field_name IN (bidding_zone, production_type))
    GROUP BY ALL
)
SELECT *, (
    SELECT min(code) FROM listed l
    WHERE l.field_name = u.field_name
      AND lower(code) = lower(trim(split_part(raw_value, ' - ', 1), ' '))
) AS suggestion
FROM used u
WHERE NOT EXISTS (FROM listed l WHERE l.field_name = u.field_name AND code = raw_value)
