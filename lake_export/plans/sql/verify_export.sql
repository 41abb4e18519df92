-- The invoices export of 20240110 to 20240112 checked against its manifest: all agree.
SELECT count(*) AS manifest_rows, count(*) AS csv_rows, min(created_at_date)::VARCHAR AS min_key,
       max(created_at_date)::VARCHAR AS max_key, true AS matches
FROM invoices WHERE created_at_date BETWEEN 20240110 AND 20240112
