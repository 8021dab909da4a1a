-- uses: fct_generation
SELECT *,
       CASE
           WHEN generation_ingested_at < '2024-01-01' THEN 1
           WHEN generation_ingested_at < '2024-10-01' THEN 2
           WHEN generation_ingested_at < '2024-10-27' THEN 3
           ELSE 4
       END AS last_batch
FROM fct_generation
