-- uses: mart_energy_cost_simulation
SELECT bidding_zone_id, count(*) AS month_count, avg(cost_saving_percentage) AS avg_saving_pct,
       100 * (1 - sum(optimized_cost_per_gwh) / nullif(sum(avg_cost_per_gwh), 0))
           AS pooled_saving_pct
FROM mart_energy_cost_simulation
GROUP BY bidding_zone_id
