-- uses: hourly_energy, hourly_prices
WITH earned AS (
    SELECT bidding_zone, production_type, month, sum(e.energy_mwh) AS energy_mwh,
           sum(e.energy_mwh * price_eur_mwh) AS revenue_eur
    FROM hourly_energy e JOIN hourly_prices USING (bidding_zone, hour_start)
    GROUP BY ALL
), baseload AS (
    SELECT bidding_zone, month, avg(price_eur_mwh) AS baseload_price_eur
    FROM hourly_prices
    GROUP BY ALL
)
SELECT earned.*,
       CASE WHEN energy_mwh > 0.001 THEN revenue_eur / energy_mwh END AS capture_price_eur,
       baseload_price_eur, capture_price_eur / nullif(baseload_price_eur, 0) AS value_factor
FROM earned JOIN baseload USING (bidding_zone, month)
