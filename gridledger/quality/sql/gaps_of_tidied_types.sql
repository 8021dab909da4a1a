WITH instants AS (
    SELECT DISTINCT bidding_zone,
           lower(trim(split_part(production_type, ' - ', 1), ' ')) AS production_type,
           date_trunc('second', datetime) AS first_after
    FROM generation_raw
), neighbours AS (
    SELECT *,
           lag(first_after) OVER (PARTITION BY bidding_zone, production_type ORDER BY first_after)
               AS last_before,
           epoch(first_after - last_before)::BIGINT AS distance
    FROM instants
), steps AS (
    SELECT bidding_zone, production_type, distance AS step_seconds
    FROM neighbours
    WHERE distance IS NOT NULL
    GROUP BY bidding_zone, production_type, distance
    QUALIFY row_number() OVER (
        PARTITION BY bidding_zone, production_type ORDER BY count(*) DESC, distance
    ) = 1
)
SELECT bidding_zone, production_type, last_before, first_after, step_seconds,
       (distance - 1) // step_seconds AS missing_readings
FROM neighbours JOIN steps USING (bidding_zone, production_type)
WHERE distance > step_seconds
