-- Delivery items of 2024-01-10 to 2024-01-12, exactly as stored.
SELECT * FROM delivery_items
WHERE try_strptime(created_at_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
