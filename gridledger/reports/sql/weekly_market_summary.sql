-- uses: market_rows
SELECT bidding_zone_id, isoyear(datetime)::INT AS iso_year, week(datetime)::INT AS iso_week_of_year,
       date_trunc('week', datetime)::DATE AS iso_week_start_date,
       isodow(datetime) >= 6 AS is_weekend, count(DISTINCT datetime::DATE) AS day_count,
       sum(mw) AS total_generation_mw, sum(mw * price) AS total_revenue_sek,
       avg(price) AS avg_price_sek
FROM market_rows
GROUP BY ALL
