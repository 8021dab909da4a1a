WITH runs AS (
    SELECT bidding_zone, run_at,
           list(DISTINCT trim(concat_ws(' - ', nullif(h.fuel, ''), nullif(h.measure, '')), ' '))
               AS present
    FROM (SELECT bidding_zone, run_at, unnest(headers) AS h FROM generation_feed)
    WHERE h IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(run_at) OVER w AS previous_run_at, lag(present) OVER w AS earlier
    FROM runs
    WINDOW w AS (PARTITION BY bidding_zone ORDER BY run_at)
)
SELECT bidding_zone, run_at, previous_run_at, production_type,
       CASE WHEN list_contains(present, production_type) THEN 'added' ELSE 'dropped' END AS drift
FROM (SELECT *, unnest(list_distinct(present || earlier)) AS production_type FROM steps)
WHERE list_contains(present, production_type) <> list_contains(earlier, production_type)
