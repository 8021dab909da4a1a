-- uses: hourly_prices
SELECT bidding_zone,
       CASE
           WHEN month(clock) BETWEEN 3 AND 5 THEN 'spring'
           WHEN month(clock) BETWEEN 6 AND 8 THEN 'summer'
           WHEN month(clock) BETWEEN 9 AND 11 THEN 'autumn'
           ELSE 'winter'
       END AS season,
       isodow(clock) >= 6 AS is_weekend, hour(clock)::INT AS local_hour, count(*) AS hour_count,
       avg(price_eur_mwh) AS avg_price_eur, quantile_cont(price_eur_mwh, 0.3) AS p30_price_eur,
       quantile_cont(price_eur_mwh, 0.9) AS p90_price_eur
FROM (SELECT *, timezone('Europe/Stockholm', hour_start) AS clock FROM hourly_prices)
GROUP BY ALL
