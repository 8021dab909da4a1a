SELECT *, try_strptime(period, '%YM%m')::DATE AS month
FROM ipi_raw
WHERE regexp_full_match(period, '[0-9]{4}M(0[1-9]|1[0-2])')
