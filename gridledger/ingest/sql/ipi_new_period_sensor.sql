WITH variables AS (
    SELECT poll_id, polled_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.variables[*]') END AS listed
    FROM (SELECT DISTINCT * FROM ipi_metadata)
), polls AS (
    SELECT poll_id, polled_at,
           list_max(json_extract_string(
               list_filter(listed, lambda v: (v ->> 'code') = 'Tid')[1], '$.values[*]'
           )) AS latest_period
    FROM variables
), followed AS (
    SELECT *, lag(latest_period IGNORE NULLS) OVER (ORDER BY polled_at, poll_id) AS cursor_before,
           row_number() OVER (PARTITION BY latest_period ORDER BY polled_at, poll_id) AS showing
    FROM polls
)
SELECT * EXCLUDE (showing),
       CASE
           WHEN latest_period IS NULL THEN 'error'
           WHEN latest_period = cursor_before THEN 'unchanged'
           WHEN showing = 1 THEN 'run'
           ELSE 'repeat'
       END AS outcome
FROM followed
