WITH frame_rows AS (
    SELECT * EXCLUDE (readings), unnest(readings) AS reading
    FROM (SELECT DISTINCT ON (response_id) * FROM generation_feed)
), cells AS (
    SELECT response_id, bidding_zone, fetched_at, reading.datetime AS datetime,
           unnest(headers) AS header, unnest(reading.mw) AS mw
    FROM frame_rows
)
SELECT response_id, datetime,
       trim(concat_ws(' - ', nullif(header.fuel, ''), nullif(header.measure, '')), ' ')
           AS production_type,
       mw AS actual_generation_mw, bidding_zone, fetched_at AS ingested_at
FROM cells
WHERE datetime IS NOT NULL AND header IS NOT NULL AND mw IS NOT NULL
