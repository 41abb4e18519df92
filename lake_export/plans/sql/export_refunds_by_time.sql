-- Refunds whose UTC refund day is 2024-01-10 to 2024-01-12, among those filed 2024-01-09 to 2024-01-13.
SELECT * FROM refunds
WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-01-09' AND DATE '2024-01-13'
  AND (refund_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
