-- uses: stg_prices, sek_rates
SELECT stg_prices.*, rate AS eur_sek_rates, price_eur_mwh * coalesce(rate, 10.8) AS price_sek_mwh,
       CASE
           WHEN greatest(price_ingested_at, rate_ingested_at) < '2024-01-01' THEN 1
           WHEN greatest(price_ingested_at, rate_ingested_at) < '2024-10-01' THEN 2
           WHEN greatest(price_ingested_at, rate_ingested_at) < '2024-10-27' THEN 3
           ELSE 4
       END AS last_batch
FROM stg_prices LEFT JOIN sek_rates ON rate_date = prices_datetime_utc::DATE
