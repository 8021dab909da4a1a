-- uses: reported_prices
SELECT bidding_zone_id, zone_name, count(*) AS price_count, avg(price) AS avg_price_sek,
       (rank() OVER (ORDER BY round(avg(price), 6) DESC))::INT AS price_rank
FROM reported_prices LEFT JOIN bidding_zones ON bidding_zone = bidding_zone_id
GROUP BY bidding_zone_id, zone_name
