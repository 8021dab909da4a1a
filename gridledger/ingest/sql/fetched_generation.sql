-- uses: generation_wide_to_long, market_responses
SELECT g.*, run_no, window_start, window_end,
       datetime >= window_start AND datetime < window_end AS in_window
FROM generation_wide_to_long g JOIN market_responses USING (response_id)
WHERE dataset = 'generation'
