-- uses: current_prices, current_readings
WITH peaks AS (
    SELECT bidding_zone, year(datetime)::INT AS year_number,
           (row_number() OVER (
               PARTITION BY bidding_zone, year(datetime) ORDER BY price_eur_mwh DESC, datetime
           ))::INT AS price_rank,
           datetime, price_eur_mwh
    FROM current_prices
    QUALIFY price_rank <= 10
), totals AS (
    SELECT bidding_zone, datetime, sum(actual_generation_mw) AS total_generation_mw,
           first(production_type ORDER BY actual_generation_mw DESC, production_type)
               AS top_production_type
    FROM current_readings
    WHERE actual_generation_mw IS NOT NULL
    GROUP BY bidding_zone, datetime
)
SELECT * FROM peaks LEFT JOIN totals USING (bidding_zone, datetime)
