-- Fees whose payment is unknown, or known but never captured or refunded.
WITH f AS (SELECT DISTINCT fee_id, payment_id FROM payment_fees),
     p AS (SELECT payment_id, bool_or(upper(trim(status)) IN ('CAPTURED', 'REFUNDED')) AS cap
           FROM payments GROUP BY 1)
SELECT f.fee_id, f.payment_id,
       CASE WHEN p.payment_id IS NULL THEN 'unknown_payment' ELSE 'not_captured' END AS issue
FROM f LEFT JOIN p ON f.payment_id = p.payment_id
WHERE p.payment_id IS NULL OR NOT p.cap
