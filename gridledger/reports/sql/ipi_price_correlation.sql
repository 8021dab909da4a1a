-- uses: current_index, monthly_market
SELECT nace_code, date_diff('month', p.month, i.month)::INT AS lag_months, count(*) AS month_count,
       CASE WHEN count(DISTINCT calendar_adj) > 1 AND count(DISTINCT avg_price_sek) > 1
           THEN corr(calendar_adj, avg_price_sek) END AS correlation
FROM current_index i
JOIN monthly_market p ON p.month BETWEEN i.month - INTERVAL 6 MONTHS AND i.month
WHERE calendar_adj IS NOT NULL
GROUP BY nace_code, lag_months
HAVING month_count >= 3
