-- uses: valid_index_rows, monthly_market
SELECT month AS observation_month, nace_code, calendar_adj AS ipi_index,
       monthly_market.* EXCLUDE (month)
FROM valid_index_rows JOIN monthly_market USING (month)
