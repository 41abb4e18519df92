-- Refunds whose dashed day key names a day from 2024-01-10 to 2024-01-12.
SELECT * FROM refunds
WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
