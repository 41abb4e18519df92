-- Invoices with a day key from 20240109 to 20240113.
SELECT * FROM invoices WHERE created_at_date BETWEEN 20240109 AND 20240113
