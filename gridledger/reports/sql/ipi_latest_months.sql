-- uses: current_index
SELECT nace_code, period, (dense_rank() OVER (ORDER BY period DESC))::INT AS recency,
       calendar_adj, not_adj, season_adj, trend, mom_pct, yoy_pct
FROM current_index
QUALIFY recency <= 36 AND nace_code IN ('28', '29', '29-30')
