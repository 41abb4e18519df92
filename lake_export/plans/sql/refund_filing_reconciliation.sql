-- Refunds against their filings; the first disagreement names the outcome.
WITH ids AS (SELECT refund_id FROM refunds UNION SELECT refund_id FROM refund_filings),
x AS (
  SELECT refund_id, EXISTS (SELECT 1 FROM refunds r WHERE r.refund_id = ids.refund_id) AS known,
         (SELECT count(*) FROM refund_filings f WHERE f.refund_id = ids.refund_id) AS filings,
         (SELECT count(*) FROM refund_filings f WHERE f.refund_id = ids.refund_id AND upper(trim(refund_status)) = 'PAID') AS paid_filings,
         EXISTS (SELECT 1 FROM refunds r WHERE r.refund_id = ids.refund_id AND upper(trim(refund_status)) = 'PAID') AS paid,
         EXISTS (SELECT 1 FROM refund_filings f JOIN refunds r USING (refund_id) WHERE f.refund_id = ids.refund_id
                 AND (f.refund_amount IS DISTINCT FROM r.refund_amount OR upper(trim(f.currency)) IS DISTINCT FROM upper(trim(r.currency)))) AS differs
  FROM ids)
SELECT refund_id, filings, paid_filings,
       CASE WHEN NOT known THEN 'unknown_refund' WHEN filings = 0 THEN 'not_filed' WHEN paid_filings > 1 THEN 'paid_twice'
            WHEN paid <> (paid_filings > 0) THEN 'status_differs' WHEN differs THEN 'amount_differs' ELSE 'agrees' END AS outcome
FROM x
