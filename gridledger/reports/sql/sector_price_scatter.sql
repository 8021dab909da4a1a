-- uses: mart_industrial_energy_correlation, dim_nace_codes
WITH by_month AS (
    SELECT observation_month, 2 * (rank() OVER (ORDER BY avg_price_sek) - 1) < count(*) OVER ()
               AS is_cheap
    FROM (SELECT DISTINCT observation_month, avg_price_sek FROM mart_industrial_energy_correlation)
)
SELECT nace_code, observation_month, min(nace_description) AS nace_description,
       max(m.ipi_index) AS ipi_index, avg_price_sek,
       max(m.ipi_index) >= 100 AND is_cheap AS is_favourable
FROM mart_industrial_energy_correlation m
JOIN by_month USING (observation_month)
LEFT JOIN dim_nace_codes USING (nace_code)
WHERE nace_code IS NOT NULL AND m.ipi_index IS NOT NULL
GROUP BY nace_code, observation_month, avg_price_sek, is_cheap
