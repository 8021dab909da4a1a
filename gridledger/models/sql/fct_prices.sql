-- uses: stg_prices, sek_rates
SELECT stg_prices.*, rate AS eur_sek_rates, price_eur_mwh * coalesce(rate, 10.8) AS price_sek_mwh
FROM stg_prices LEFT JOIN sek_rates ON rate_date = prices_datetime_utc::DATE
