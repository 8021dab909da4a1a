-- uses: fct_generation
SELECT coalesce(display_name, production_type) AS fuel, count(*) AS reading_count,
       sum(actual_generation_mw) AS total_generation_mw,
       100 * total_generation_mw / nullif(sum(total_generation_mw) OVER (), 0) AS share_pct
FROM fct_generation
GROUP BY fuel
