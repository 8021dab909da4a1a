SELECT bidding_zone, datetime,
       first(p.price_eur_mwh ORDER BY p.ingested_at DESC, p.price_eur_mwh DESC NULLS LAST)
           AS price_eur_mwh,
       max(p.ingested_at) AS ingested_at, min(p.ingested_at) AS first_ingested_at,
       count(*) AS delivery_count
FROM prices_raw p
GROUP BY bidding_zone, datetime
