WITH responses AS (
    SELECT 'generation' AS dataset, response_id, run_at, start_date, end_date, bidding_zone
    FROM generation_feed
    UNION
    SELECT 'prices', response_id, run_at, start_date, end_date, bidding_zone FROM price_feed
), dated AS (
    SELECT *, start_date IS NOT NULL AND end_date IS NOT NULL AS is_backfill,
           timezone('Europe/Stockholm', date_trunc('day', timezone('Europe/Stockholm', run_at)))
               AS today
    FROM responses
)
SELECT *,
       dense_rank() OVER (ORDER BY run_at, start_date NULLS FIRST, end_date NULLS FIRST) AS run_no,
       CASE WHEN is_backfill THEN timezone('Europe/Stockholm', start_date::TIMESTAMP)
           ELSE today - INTERVAL 48 HOURS END AS window_start,
       CASE WHEN is_backfill THEN timezone('Europe/Stockholm', end_date::TIMESTAMP)
           ELSE today END AS window_end
FROM dated
