-- uses: published_index_rows
WITH offered AS (
    SELECT nace_code, period, published_at,
           EXISTS (FROM ipi_raw r WHERE r.period = p.period) AS has_period,
           EXISTS (FROM ipi_raw r WHERE r.period = p.period AND r.nace_code = p.nace_code)
               AS has_pair
    FROM published_index_rows p
    WHERE nace_code IS NOT NULL AND period IS NOT NULL
)
SELECT period, count(DISTINCT nace_code) AS offered_sectors,
       count(DISTINCT nace_code) FILTER (NOT has_pair) AS missing_sectors,
       min(published_at) AS first_published_at,
       CASE WHEN NOT has_period THEN 'new' WHEN missing_sectors > 0 THEN 'incomplete'
           ELSE 'loaded' END AS status
FROM offered
GROUP BY period, has_period
