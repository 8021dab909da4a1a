-- uses: price_series_to_long, market_responses
SELECT p.*, run_no, window_start, window_end,
       datetime >= window_start AND datetime < window_end AS in_window
FROM price_series_to_long p JOIN market_responses USING (response_id)
WHERE dataset = 'prices'
