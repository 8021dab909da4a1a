-- uses: fct_energy_market_hourly, fct_ipi, mart_energy_cost_simulation, mart_industrial_energy_correlation, dim_nace_codes
WITH measured (model, month, measure) AS (
    SELECT 'fct_energy_market_hourly', date_trunc('month', generation_datetime_utc)::DATE,
           estimated_revenue_sek
    FROM fct_energy_market_hourly
    UNION ALL
    SELECT 'fct_ipi', period_ipi, calendar_adjusted_ipi FROM fct_ipi
    UNION ALL
    SELECT 'mart_energy_cost_simulation', month, avg_cost_per_gwh FROM mart_energy_cost_simulation
    UNION ALL
    SELECT 'mart_industrial_energy_correlation', observation_month, ipi_index
    FROM mart_industrial_energy_correlation
)
SELECT model, month, count(*) AS row_count, sum(measure) AS measure_total
FROM measured
GROUP BY model, month
UNION ALL
SELECT 'dim_date', NULL, DATE '2030-12-31' - DATE '2020-01-01' + 1, NULL
UNION ALL
SELECT 'dim_nace_codes', NULL, count(*), NULL FROM dim_nace_codes
