SELECT bidding_zone, timezone('Europe/Stockholm', datetime)::DATE AS local_day,
       count(*) AS row_count, count(*) - count(price_eur_mwh) AS null_count,
       count(*) FILTER (price_eur_mwh < 0) AS negative_count, min(price_eur_mwh) AS min_price_eur,
       avg(price_eur_mwh) AS avg_price_eur, max(price_eur_mwh) AS max_price_eur,
       max(ingested_at) AS last_ingested_at
FROM prices_raw
GROUP BY ALL
