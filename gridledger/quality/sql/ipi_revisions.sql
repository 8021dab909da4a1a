-- uses: published_index_rows
WITH figures AS (
    SELECT nace_code, period, published_at, lag(published_at) OVER w AS previous_published_at,
           lag(max(calendar_adj)) OVER w AS previous_value, max(calendar_adj) AS revised_value
    FROM published_index_rows
    WHERE nace_code IS NOT NULL AND period IS NOT NULL AND calendar_adj IS NOT NULL
    GROUP BY nace_code, period, published_at
    WINDOW w AS (PARTITION BY nace_code, period ORDER BY published_at)
)
SELECT *,
       (row_number() OVER (PARTITION BY nace_code, period ORDER BY published_at))::INT
           AS revision_no
FROM figures
WHERE revised_value <> previous_value
