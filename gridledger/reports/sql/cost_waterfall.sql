-- uses: mart_energy_cost_simulation
SELECT month, bidding_zone_id, avg_cost_per_gwh - optimized_cost_per_gwh AS saving_per_gwh,
       CASE sign(saving_per_gwh) WHEN 1 THEN 'saving' WHEN -1 THEN 'loss' ELSE 'flat' END
           AS direction,
       sum(saving_per_gwh) OVER w - saving_per_gwh AS bar_start,
       sum(saving_per_gwh) OVER w AS bar_end
FROM mart_energy_cost_simulation
WINDOW w AS (PARTITION BY bidding_zone_id ORDER BY month)
