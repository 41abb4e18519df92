-- Open invoices and platform loans of each customer in rupiah.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur, strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS d, conversion_rate AS rate
  FROM exchange_rates
  WHERE conversion_type = 'Corporate' AND upper(trim(to_currency)) = 'IDR' AND conversion_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cur, d ORDER BY last_update_date DESC, rate_id DESC) = 1),
p AS (
  SELECT payment_id, invoice_id, upper(trim(currency)) AS currency, (updated_at AT TIME ZONE 'UTC')::DATE AS day, amount
  FROM payments WHERE upper(trim(status)) = 'CAPTURED'
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq) = 1),
i AS (
  SELECT customer_id, upper(trim(v.currency)) AS currency, DATE '2024-03-31' AS day,
         v.amount - coalesce((SELECT sum(p.amount) FROM p WHERE p.invoice_id = v.invoice_id), 0) AS amount
  FROM invoices v WHERE v.amount IS NOT NULL AND coalesce(upper(trim(status)) NOT IN ('VOID', 'EXPIRED'), true)),
o AS (SELECT customer_id, 1 AS inv, amount::DOUBLE * CASE WHEN i.currency = 'IDR' THEN 1.0 ELSE rate END AS idr, NULL::BIGINT AS loan
      FROM i ASOF LEFT JOIN r ON i.currency = r.cur AND i.day >= r.d WHERE amount > 0),
a AS (SELECT customer_id, 0, NULL::DOUBLE, max(outstanding_principal_amount_customer) AS loan FROM platform_aging
      WHERE report_date = (SELECT max(report_date) FROM platform_aging) GROUP BY loan_id, customer_id HAVING loan > 0),
s AS (SELECT customer_id, sum(inv)::BIGINT AS open_invoices, count(loan) AS loans, coalesce(sum(idr), 0) AS invoices_idr,
             coalesce(sum(loan), 0)::BIGINT AS loans_idr, count(*) FILTER (inv = 1 AND idr IS NULL) AS unconverted
      FROM (FROM o UNION ALL FROM a) GROUP BY 1)
SELECT customer_id, open_invoices, loans, invoices_idr, loans_idr, invoices_idr + loans_idr AS total_idr, unconverted FROM s
