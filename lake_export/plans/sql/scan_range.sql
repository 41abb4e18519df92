-- Invoices with a day key from 20240110 to 20240112.
SELECT * FROM invoices WHERE created_at_date BETWEEN 20240110 AND 20240112
