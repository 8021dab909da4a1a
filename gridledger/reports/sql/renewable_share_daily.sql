-- uses: hourly_energy, hourly_prices
WITH energy AS (
    SELECT bidding_zone, hour_start::DATE AS utc_day,
           coalesce(sum(energy_mwh) FILTER (is_renewable), 0) AS renewable_mwh,
           coalesce(sum(energy_mwh) FILTER (NOT is_renewable), 0) AS other_mwh,
           coalesce(sum(energy_mwh) FILTER (is_renewable IS NULL), 0) AS unknown_mwh,
           CASE WHEN sum(energy_mwh) > 0.001 THEN 100 * renewable_mwh / sum(energy_mwh) END
               AS renewable_pct
    FROM hourly_energy LEFT JOIN production_types USING (production_type)
    GROUP BY bidding_zone, utc_day
), prices AS (
    SELECT bidding_zone, hour_start::DATE AS utc_day, avg(price_eur_mwh) AS avg_price_eur
    FROM hourly_prices
    GROUP BY ALL
)
SELECT * FROM energy LEFT JOIN prices USING (bidding_zone, utc_day)
