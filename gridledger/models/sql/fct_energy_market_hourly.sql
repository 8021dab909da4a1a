-- uses: market_rows
SELECT datetime AS generation_datetime_utc, datetime::DATE::VARCHAR AS date_day,
       strftime(datetime, '%H:%M') AS hourly_timestamp, bidding_zone_id, production_type,
       mw AS actual_generation_mw, price AS price_sek_per_mwh, mw * price AS estimated_revenue_sek
FROM market_rows
