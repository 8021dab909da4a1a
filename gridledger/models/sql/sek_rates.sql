SELECT rate_date, rate, ingested_at AS rate_ingested_at
FROM fx_rates_raw
WHERE base = 'EUR' AND quote = 'SEK'
