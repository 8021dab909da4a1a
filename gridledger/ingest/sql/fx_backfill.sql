-- uses: rate_records
WITH offered AS (
    FROM rate_records
    WHERE endpoint = 'series' AND shape = 'ARRAY' AND rate_date >= '2020-01-01'
      AND base = asked_base AND quote = asked_quote
), history AS (
    SELECT base, quote, '-infinity'::TIMESTAMPTZ AS fetched_at, 0 AS response_id
    FROM fx_rates_raw WHERE rate_date < '2024-01-01'
    UNION
    SELECT base, quote, fetched_at, response_id FROM offered WHERE rate_date < '2024-01-01'
)
SELECT * FROM fx_rates_raw
UNION ALL
SELECT rate_date, base, quote, rate, fetched_at
FROM offered o
WHERE NOT EXISTS (
    FROM history h
    WHERE h.base = o.base AND h.quote = o.quote
      AND (h.fetched_at, h.response_id) < (o.fetched_at, o.response_id)
)
