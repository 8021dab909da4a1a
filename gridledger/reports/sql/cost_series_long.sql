-- uses: mart_energy_cost_simulation
SELECT month, bidding_zone_id, unnest(['standard', 'shifted']) AS scenario,
       unnest([avg_cost_per_gwh, optimized_cost_per_gwh]) AS cost_per_gwh
FROM mart_energy_cost_simulation
