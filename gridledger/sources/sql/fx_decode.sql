-- uses: rate_records
SELECT response_id, record_no, rate_date, base, quote, rate,
       CASE
           WHEN record_no = 0 THEN 'unreadable'
           WHEN rate_date IS NULL THEN 'bad_date'
           WHEN base IS DISTINCT FROM asked_base OR quote IS DISTINCT FROM asked_quote
               THEN 'wrong_pair'
           WHEN rate IS NULL OR rate <= 0 THEN 'bad_rate'
           ELSE 'ok'
       END AS status
FROM rate_records
