-- uses: current_prices, zone_price_coupling
WITH RECURSIVE links AS (
    SELECT month, unnest([zone_a, zone_b]) AS reached, unnest([zone_b, zone_a]) AS neighbour
    FROM zone_price_coupling
    WHERE shared_instants >= 24 AND 10 * equal_instants >= 7 * shared_instants
), reachable AS (
    SELECT DISTINCT bidding_zone, month, bidding_zone AS reached FROM current_prices
    UNION
    SELECT bidding_zone, month, neighbour FROM reachable JOIN links USING (month, reached)
)
SELECT bidding_zone, month, min(reached) AS area_id, count(*) AS area_size
FROM reachable
GROUP BY ALL
