-- uses: fetched_prices
WITH kept AS (FROM fetched_prices WHERE in_window)
SELECT datetime, price_eur_mwh, bidding_zone, ingested_at
FROM (SELECT *, 0 AS run_no FROM prices_raw UNION ALL BY NAME FROM kept) r
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT bidding_zone, run_no, window_start, window_end FROM kept) later
    WHERE later.run_no > r.run_no AND later.bidding_zone = r.bidding_zone
      AND r.datetime >= later.window_start AND r.datetime < later.window_end
)
