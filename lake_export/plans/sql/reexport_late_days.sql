-- All payments changed on a UTC day on which a row of the load of 1 February 2024 changed.
SELECT * FROM payments
WHERE (updated_at AT TIME ZONE 'UTC')::DATE IN (SELECT (updated_at AT TIME ZONE 'UTC')::DATE FROM payments WHERE created_at_date = 20240201)
