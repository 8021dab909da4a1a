-- uses: market_rows
SELECT month, sum(mw) AS total_generation_mw, avg(price) AS avg_price_sek,
       sum(mw * price) AS total_revenue_sek
FROM market_rows
GROUP BY month
