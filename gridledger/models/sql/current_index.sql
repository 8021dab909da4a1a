-- uses: valid_index_rows
SELECT * FROM valid_index_rows
WHERE nace_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nace_code, period
    ORDER BY ingested_at DESC, calendar_adj DESC, not_adj DESC, season_adj DESC, trend DESC,
             mom_pct DESC, yoy_pct DESC
) = 1
