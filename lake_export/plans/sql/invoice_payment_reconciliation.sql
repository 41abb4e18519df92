-- Invoices with payment attempts, captured amount and outcome, from each payment's current row.
WITH c AS (SELECT * FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
     a AS (SELECT invoice_id, count(*) AS attempts,
                  count(*) FILTER (WHERE upper(trim(status)) = 'CAPTURED') AS caps,
                  sum(amount) FILTER (WHERE upper(trim(status)) = 'CAPTURED') AS cap
           FROM c WHERE invoice_id IS NOT NULL GROUP BY 1)
SELECT i.invoice_id, i.amount, coalesce(a.attempts, 0) AS attempts,
       coalesce(a.cap, 0)::DECIMAL(28, 2) AS captured_amount,
       CASE WHEN i.amount IS NULL THEN 'unknown'
            WHEN coalesce(a.caps, 0) = 0 THEN 'unpaid'
            WHEN coalesce(a.cap, 0) = i.amount THEN 'paid'
            WHEN coalesce(a.cap, 0) < i.amount THEN 'under'
            ELSE 'over' END AS outcome
FROM invoices i LEFT JOIN a ON i.invoice_id = a.invoice_id
