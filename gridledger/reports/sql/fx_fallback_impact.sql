-- uses: prices_last_known_rate
SELECT bidding_zone, date_trunc('month', datetime)::DATE AS month, count(*) AS price_count,
       count(*) FILTER (rate_age_days IS DISTINCT FROM 0) AS fallback_count,
       avg(price_sek_mwh) AS avg_sek_last_known,
       avg(price_eur_mwh * CASE WHEN rate_age_days = 0 THEN rate ELSE 10.8 END) AS avg_sek_fallback
FROM prices_last_known_rate
GROUP BY ALL
