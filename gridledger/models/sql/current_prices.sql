SELECT *, date_trunc('month', datetime)::DATE AS month
FROM prices_raw
QUALIFY price_eur_mwh IS NOT NULL AND row_number() OVER (
    PARTITION BY bidding_zone, datetime ORDER BY ingested_at DESC, price_eur_mwh DESC NULLS LAST
) = 1
