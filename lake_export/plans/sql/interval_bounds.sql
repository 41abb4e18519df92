-- Refund times with bounds one calendar month before and after (UTC).
SELECT refund_id, refund_time, refund_time - INTERVAL 1 MONTH AS lower, refund_time + INTERVAL 1 MONTH AS upper FROM refunds
