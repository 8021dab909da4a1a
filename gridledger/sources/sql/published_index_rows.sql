-- uses: index_cells
SELECT nace_code, period,
       max(measure_value) FILTER (measure = 'calendar_adj') AS calendar_adj,
       max(measure_value) FILTER (measure = 'not_adj') AS not_adj,
       max(measure_value) FILTER (measure = 'season_adj') AS season_adj,
       max(measure_value) FILTER (measure = 'trend') AS trend,
       max(measure_value) FILTER (measure = 'mom_pct') AS mom_pct,
       max(measure_value) FILTER (measure = 'yoy_pct') AS yoy_pct,
       fetched_at AS ingested_at, published_at
FROM index_cells
GROUP BY response_id, record_no, nace_code, period, fetched_at, published_at
