-- uses: market_responses, fetched_generation, fetched_prices
WITH fetched AS (
    SELECT 'generation' AS dataset, response_id, in_window FROM fetched_generation
    UNION ALL
    SELECT 'prices', response_id, in_window FROM fetched_prices
)
SELECT dataset, run_at, start_date, end_date,
       CASE WHEN is_backfill THEN 'backfill' ELSE 'daily' END AS mode, window_start, window_end,
       count(DISTINCT bidding_zone) FILTER (in_window IS NOT NULL) AS zones_answered,
       count(DISTINCT bidding_zone) - zones_answered AS zones_empty,
       count(in_window) AS rows_fetched,
       count(*) FILTER (in_window) AS rows_loaded,
       CASE WHEN rows_fetched = 0 THEN 'failed' ELSE 'success' END AS status
FROM market_responses LEFT JOIN fetched USING (dataset, response_id)
GROUP BY dataset, run_at, start_date, end_date, is_backfill, window_start, window_end
