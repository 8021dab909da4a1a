-- uses: ingest_generation, ingest_prices
WITH lost_readings AS (
    SELECT datetime, production_type, bidding_zone FROM generation_raw
    UNION SELECT datetime, production_type, bidding_zone FROM fetched_generation
    EXCEPT SELECT datetime, production_type, bidding_zone FROM ingest_generation
), lost_prices AS (
    SELECT datetime, bidding_zone FROM prices_raw
    UNION SELECT datetime, bidding_zone FROM fetched_prices
    EXCEPT SELECT datetime, bidding_zone FROM ingest_prices
)
SELECT dataset, bidding_zone, timezone('Europe/Stockholm', datetime)::DATE AS local_day,
       count(*) AS lost_keys
FROM (
    SELECT 'generation' AS dataset, bidding_zone, datetime FROM lost_readings
    UNION ALL
    SELECT 'prices', bidding_zone, datetime FROM lost_prices
)
GROUP BY ALL
