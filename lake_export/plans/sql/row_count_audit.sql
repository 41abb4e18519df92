-- Padded scan rows before and after the exact window filter.
SELECT count(*) AS rows_before, count(*) FILTER (WHERE created_at_date BETWEEN 20240110 AND 20240112) AS rows_after
FROM payments WHERE created_at_date BETWEEN 20240109 AND 20240113
