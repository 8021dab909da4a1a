-- uses: fct_prices
SELECT bidding_zone_id, prices_datetime_utc AS datetime,
       date_trunc('month', prices_datetime_utc)::DATE AS month, price_sek_mwh AS price
FROM fct_prices
WHERE prices_datetime_utc >= '2019-01-01'
