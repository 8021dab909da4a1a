-- uses: current_prices, sek_rates
WITH daily AS (
    SELECT rate_date, first(rate ORDER BY rate_ingested_at DESC, rate DESC) AS known_rate
    FROM sek_rates
    WHERE rate IS NOT NULL
    GROUP BY rate_date
)
SELECT bidding_zone, datetime, price_eur_mwh, coalesce(known_rate, 10.8) AS rate, rate_date,
       (datetime::DATE - rate_date)::INT AS rate_age_days, price_eur_mwh * rate AS price_sek_mwh
FROM current_prices ASOF LEFT JOIN daily ON datetime::DATE >= rate_date
