-- uses: current_prices
WITH listed AS (
    SELECT bidding_zone, country, month, datetime, price_eur_mwh AS price
    FROM current_prices JOIN bidding_zones USING (bidding_zone)
)
SELECT a.bidding_zone AS zone_a, b.bidding_zone AS zone_b, month, country,
       count(*) AS shared_instants, count(*) FILTER (a.price = b.price) AS equal_instants,
       avg(abs(a.price - b.price)) AS avg_abs_spread_eur,
       CASE WHEN count(*) >= 3 AND min(a.price) < max(a.price) AND min(b.price) < max(b.price)
           THEN corr(a.price, b.price) END AS correlation
FROM listed a JOIN listed b USING (country, month, datetime)
WHERE a.bidding_zone < b.bidding_zone
GROUP BY zone_a, zone_b, month, country
