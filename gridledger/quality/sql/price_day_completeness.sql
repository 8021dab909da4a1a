WITH seen AS (
    SELECT bidding_zone, timezone('Europe/Stockholm', datetime)::DATE AS local_day,
           count(DISTINCT date_trunc('hour', datetime)) FILTER (price_eur_mwh IS NOT NULL) AS priced
    FROM prices_raw
    GROUP BY ALL
), all_days AS (
    SELECT bidding_zone,
           unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE
               AS local_day
    FROM seen
    GROUP BY bidding_zone
)
SELECT bidding_zone, local_day,
       date_sub(
           'hour',
           timezone('Europe/Stockholm', local_day::TIMESTAMP),
           timezone('Europe/Stockholm', (local_day + 1)::TIMESTAMP)
       )::INT AS expected_hours,
       coalesce(priced, 0)::INT AS priced_hours,
       CASE priced_hours WHEN 0 THEN 'empty' WHEN expected_hours THEN 'complete'
           ELSE 'incomplete' END AS status
FROM all_days LEFT JOIN seen USING (bidding_zone, local_day)
