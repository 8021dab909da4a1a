-- uses: gaps_of_tidied_types, price_day_completeness
WITH holes AS (
    SELECT bidding_zone, last_before + to_seconds(step_seconds) AS first_missing,
           last_before + to_seconds(step_seconds * missing_readings) AS last_missing
    FROM gaps_of_tidied_types
), wanted AS (
    SELECT 'generation' AS dataset, bidding_zone,
           unnest(generate_series(
               timezone('Europe/Stockholm', first_missing)::DATE,
               timezone('Europe/Stockholm', last_missing)::DATE,
               INTERVAL 1 DAY
           ))::DATE AS local_day
    FROM holes
    UNION
    SELECT 'prices', bidding_zone, local_day FROM price_day_completeness WHERE status <> 'complete'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, bidding_zone ORDER BY local_day) AS n
    FROM wanted
)
SELECT dataset, bidding_zone, min(local_day) AS start_date, max(local_day) + 1 AS end_date,
       count(*) AS day_count
FROM numbered
GROUP BY dataset, bidding_zone, local_day - n::INT
