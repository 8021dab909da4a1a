-- uses: hourly_prices
WITH candidates AS (
    SELECT bidding_zone, local_day, hour_start AS window_start,
           avg(price_eur_mwh) OVER ahead AS window_price_eur,
           avg(price_eur_mwh) OVER whole_day AS day_price_eur,
           (count(*) OVER whole_day)::INT AS priced_hours
    FROM (SELECT *, timezone('Europe/Stockholm', hour_start)::DATE AS local_day FROM hourly_prices)
    WINDOW whole_day AS (PARTITION BY bidding_zone, local_day),
           ahead AS (
               PARTITION BY bidding_zone, local_day ORDER BY hour_start
               RANGE BETWEEN CURRENT ROW AND INTERVAL 3 HOURS FOLLOWING
           )
    QUALIFY count(*) OVER ahead = 4
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY bidding_zone, local_day ORDER BY round(window_price_eur, 6), window_start
) = 1
