-- Receipts and paid refunds of each booking in rupiah.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur, strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS d, conversion_rate AS rate
  FROM exchange_rates
  WHERE conversion_type = 'Corporate' AND upper(trim(to_currency)) = 'IDR' AND conversion_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cur, d ORDER BY last_update_date DESC, rate_id DESC) = 1),
p AS (
  SELECT payment_id, invoice_id, upper(trim(currency)) AS currency, (updated_at AT TIME ZONE 'UTC')::DATE AS day, amount
  FROM payments WHERE upper(trim(status)) = 'CAPTURED'
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq) = 1),
b AS (
  SELECT pd_booking_id, upper(trim(currency)) AS currency, (refund_time AT TIME ZONE 'UTC')::DATE AS day, refund_amount AS amount
  FROM refunds WHERE upper(trim(refund_status)) = 'PAID'),
i AS (SELECT booking_id, 'p' AS kind, p.currency, day, p.amount FROM p LEFT JOIN invoices USING (invoice_id)
      UNION ALL SELECT pd_booking_id, 'b', currency, day, amount FROM b),
x AS (SELECT booking_id, kind, amount::DOUBLE * CASE WHEN i.currency = 'IDR' THEN 1.0 ELSE rate END AS idr, 0 AS n FROM i ASOF LEFT JOIN r ON i.currency = r.cur AND i.day >= r.d
      UNION ALL SELECT booking_id, 'i', 0.0, 1 FROM invoices),
s AS (SELECT booking_id, sum(n)::BIGINT AS invoices, coalesce(sum(idr) FILTER (kind = 'p'), 0) AS paid_idr,
             coalesce(sum(idr) FILTER (kind = 'b'), 0) AS refunded_idr, count(*) FILTER (idr IS NULL) AS unconverted
      FROM x GROUP BY 1)
SELECT *, unconverted = 0 AND refunded_idr > paid_idr + 1 AS over_refunded FROM s
