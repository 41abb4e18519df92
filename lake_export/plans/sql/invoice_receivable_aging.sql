-- Open invoices (unpaid or underpaid, payment state on 31 March 2024) by days past due bucket and currency.
WITH c AS (SELECT * FROM payments
           WHERE coalesce((updated_at AT TIME ZONE 'UTC')::DATE <= DATE '2024-03-31', true)
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
     a AS (SELECT invoice_id,
                  count(*) FILTER (WHERE upper(trim(status)) = 'CAPTURED') AS caps,
                  coalesce(sum(amount) FILTER (WHERE upper(trim(status)) = 'CAPTURED'), 0) AS cap
           FROM c WHERE invoice_id IS NOT NULL GROUP BY 1),
     o AS (SELECT i.invoice_id, upper(trim(i.currency)) AS currency, i.amount - coalesce(a.cap, 0) AS outstanding,
                  CASE WHEN i.due_at IS NOT NULL
                       THEN greatest(datediff('day', (i.due_at AT TIME ZONE 'UTC')::DATE, DATE '2024-03-31'), 0)
                  END AS dpd
           FROM invoices i LEFT JOIN a ON i.invoice_id = a.invoice_id
           WHERE i.amount IS NOT NULL AND coalesce(i.created_at_date <= 20240331, true)
             AND coalesce(upper(trim(i.status)) NOT IN ('VOID', 'EXPIRED'), true)
             AND (coalesce(a.caps, 0) = 0 OR coalesce(a.cap, 0) < i.amount))
SELECT CASE WHEN dpd IS NULL THEN NULL WHEN dpd <= 0 THEN 'Current' WHEN dpd <= 30 THEN '1-30'
            WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' ELSE '>90' END AS bucket,
       currency, count(*) AS invoices, sum(outstanding)::DECIMAL(28, 2) AS outstanding_amount
FROM o GROUP BY ALL
