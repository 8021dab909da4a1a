-- uses: current_index
WITH growth AS (
    SELECT c.nace_code, c.period, 'mom' AS measure, c.mom_pct AS reported_pct,
           100 * (c.season_adj / nullif(e.season_adj, 0) - 1) AS computed_pct
    FROM current_index c
    LEFT JOIN current_index e ON e.nace_code = c.nace_code AND e.month = c.month - INTERVAL 1 MONTH
    UNION ALL
    SELECT c.nace_code, c.period, 'yoy', c.yoy_pct,
           100 * (c.calendar_adj / nullif(e.calendar_adj, 0) - 1)
    FROM current_index c
    LEFT JOIN current_index e ON e.nace_code = c.nace_code AND e.month = c.month - INTERVAL 1 YEAR
)
SELECT *,
       CASE
           WHEN reported_pct IS NULL OR computed_pct IS NULL THEN 'unchecked'
           WHEN round(abs(reported_pct - computed_pct), 6) > 0.5 THEN 'mismatch'
           ELSE 'ok'
       END AS status
FROM growth
