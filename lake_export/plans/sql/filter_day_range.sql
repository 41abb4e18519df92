-- Refunds whose dashed day key names 2023-12-31, 2024-01-01 or 2024-01-02.
SELECT * FROM refunds
WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2023-12-31' AND DATE '2024-01-02'
