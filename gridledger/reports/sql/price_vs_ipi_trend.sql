-- uses: mart_industrial_energy_correlation
SELECT observation_month, avg_price_sek,
       avg(ipi_index) FILTER (nace_code = '28') AS ipi_28,
       avg(ipi_index) FILTER (nace_code = '29') AS ipi_29,
       avg(ipi_index) FILTER (nace_code = '29-30') AS ipi_29_30,
       avg(ipi_index) FILTER (nace_code IS NOT NULL) AS ipi_all,
       count(DISTINCT nace_code) AS sector_count
FROM mart_industrial_energy_correlation
GROUP BY ALL
