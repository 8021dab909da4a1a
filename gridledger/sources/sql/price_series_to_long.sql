SELECT response_id, point.datetime AS datetime, point.price_eur_mwh AS price_eur_mwh,
       bidding_zone, fetched_at AS ingested_at
FROM (
    SELECT response_id, bidding_zone, fetched_at, unnest(points) AS point
    FROM (SELECT DISTINCT ON (response_id) * FROM price_feed)
)
WHERE point.datetime IS NOT NULL
