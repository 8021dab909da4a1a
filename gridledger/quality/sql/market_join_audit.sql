-- uses: current_readings, market_rows
WITH counted AS (
    SELECT bidding_zone, datetime, 'reading' AS kind,
           EXISTS (FROM prices_raw p
                   WHERE (p.bidding_zone, p.datetime) = (g.bidding_zone, g.datetime))
               AS is_matched
    FROM current_readings g
    UNION ALL
    SELECT bidding_zone, datetime, 'price', EXISTS (
        FROM generation_raw g WHERE (p.bidding_zone, p.datetime) = (g.bidding_zone, g.datetime)
    )
    FROM prices_raw p
    UNION ALL
    SELECT bidding_zone_id, datetime, 'market', true FROM market_rows
)
SELECT bidding_zone, date_trunc('month', datetime)::DATE AS month,
       count(*) FILTER (kind = 'reading') AS reading_count,
       count(*) FILTER (kind = 'reading' AND NOT is_matched) AS unpriced_readings,
       count(*) FILTER (kind = 'price') AS price_rows,
       count(*) FILTER (kind = 'price' AND NOT is_matched) AS unused_price_rows,
       count(*) FILTER (kind = 'market') AS market_rows,
       market_rows - reading_count + unpriced_readings AS surplus_rows
FROM counted
GROUP BY bidding_zone, month
