-- uses: avg_price_by_zone
SELECT country, count(*) AS zone_count,
       first(bidding_zone ORDER BY round(avg_price_sek, 6), bidding_zone) AS cheapest_zone,
       first(bidding_zone ORDER BY round(avg_price_sek, 6) DESC, bidding_zone) AS dearest_zone,
       first(avg_price_sek ORDER BY round(avg_price_sek, 6), bidding_zone) AS cheapest_avg_sek,
       first(avg_price_sek ORDER BY round(avg_price_sek, 6) DESC, bidding_zone) AS dearest_avg_sek,
       100 * (dearest_avg_sek - cheapest_avg_sek) / nullif(cheapest_avg_sek, 0) AS spread_pct
FROM avg_price_by_zone JOIN bidding_zones ON bidding_zone = bidding_zone_id
GROUP BY country
