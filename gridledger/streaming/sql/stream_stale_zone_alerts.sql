SELECT bidding_zone, ingested_at AS last_loaded_at, ingested_at + INTERVAL 48 HOURS AS stale_from,
       lead(ingested_at) OVER (PARTITION BY bidding_zone ORDER BY ingested_at) AS resumed_at
FROM (SELECT DISTINCT bidding_zone, ingested_at FROM generation_raw)
QUALIFY coalesce(resumed_at, max(ingested_at) OVER ()) > stale_from
