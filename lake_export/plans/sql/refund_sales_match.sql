-- Each refund with the count and total of its booking's sales lines.
WITH s AS (SELECT pd_booking_id, count(*) AS n, sum(total_amount_idr)::DECIMAL(28, 2) AS t FROM train_sales GROUP BY 1)
SELECT r.refund_id, coalesce(s.n, 0) AS sales_lines, s.t AS sales_total_idr
FROM refunds r LEFT JOIN s ON r.pd_booking_id = s.pd_booking_id
