-- uses: hourly_energy, hourly_prices
SELECT hourly_energy.*, price_eur_mwh, energy_mwh * price_eur_mwh AS revenue_eur
FROM hourly_energy LEFT JOIN hourly_prices USING (bidding_zone, hour_start)
