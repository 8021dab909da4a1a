-- uses: fct_prices
SELECT datetime, bidding_zone, production_type,
       coalesce(g.actual_generation_mw, 0) AS actual_generation_mw,
       price_sek_mwh AS price_sek_per_mwh,
       coalesce(g.actual_generation_mw, 0) * price_sek_mwh AS estimated_revenue_sek,
       ingested_at AS generation_ingested_at, price_ingested_at
FROM generation_raw g
JOIN fct_prices ON datetime = prices_datetime_utc AND bidding_zone = bidding_zone_id
WHERE abs(epoch_us(ingested_at) - epoch_us(price_ingested_at)) <= 48 * 3600000000
