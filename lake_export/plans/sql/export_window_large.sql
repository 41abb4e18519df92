-- January's payments by day key.
SELECT * FROM payments WHERE created_at_date BETWEEN 20240101 AND 20240131
