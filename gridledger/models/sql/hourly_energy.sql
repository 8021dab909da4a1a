-- uses: current_readings
SELECT bidding_zone, production_type, date_trunc('hour', datetime) AS hour_start,
       count(*) AS reading_count, round(avg(actual_generation_mw), 6) AS energy_mwh
FROM current_readings
WHERE actual_generation_mw IS NOT NULL
GROUP BY ALL
