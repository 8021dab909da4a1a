-- uses: hourly_energy, hourly_prices
WITH shares AS (
    SELECT bidding_zone, hour_start,
           100 * coalesce(sum(energy_mwh) FILTER (is_renewable), 0) / sum(energy_mwh) AS pct
    FROM hourly_energy LEFT JOIN production_types USING (production_type)
    GROUP BY bidding_zone, hour_start
    HAVING sum(energy_mwh) > 0.001
)
SELECT bidding_zone,
       10 * greatest(0, least(9, floor(round(pct, 6) / 10)))::INT AS renewable_pct_from,
       count(*) AS hour_count, count(*) FILTER (price_eur_mwh < 0) AS negative_hours,
       avg(price_eur_mwh) AS avg_price_eur
FROM shares JOIN hourly_prices USING (bidding_zone, hour_start)
GROUP BY ALL
