-- uses: market_rows
WITH placed AS (
    SELECT coalesce(country, 'unknown') AS country, bidding_zone_id,
           year(month)::INT AS year_number,
           quarter(month)::INT AS quarter_of_year, mw, price
    FROM market_rows LEFT JOIN bidding_zones ON bidding_zone = bidding_zone_id
)
SELECT CASE
           WHEN country IS NULL THEN 'total'
           WHEN bidding_zone_id IS NULL THEN 'country'
           WHEN year_number IS NULL THEN 'zone'
           WHEN quarter_of_year IS NULL THEN 'year'
           ELSE 'quarter'
       END AS level,
       country, bidding_zone_id, year_number, quarter_of_year, count(*) AS market_rows,
       sum(mw) AS total_generation_mw, sum(mw * price) AS total_revenue_sek
FROM placed
GROUP BY ROLLUP (country, bidding_zone_id, year_number, quarter_of_year)
HAVING count(*) > 0
