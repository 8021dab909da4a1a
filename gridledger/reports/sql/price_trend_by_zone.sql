-- uses: reported_prices
WITH means AS (
    SELECT bidding_zone_id, month, count(*) AS price_count, avg(price) AS avg_price_sek
    FROM reported_prices
    GROUP BY ALL
)
SELECT c.*, m.avg_price_sek AS previous_month_sek, y.avg_price_sek AS previous_year_sek
FROM means c
LEFT JOIN means m ON m.bidding_zone_id = c.bidding_zone_id AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN means y ON y.bidding_zone_id = c.bidding_zone_id AND y.month = c.month - INTERVAL 1 YEAR
