-- uses: current_readings, fct_prices
SELECT datetime, date_trunc('month', datetime)::DATE AS month, bidding_zone_id, production_type,
       coalesce(actual_generation_mw, 0) AS mw, price_sek_mwh AS price
FROM current_readings
JOIN fct_prices ON datetime = prices_datetime_utc AND bidding_zone = bidding_zone_id
