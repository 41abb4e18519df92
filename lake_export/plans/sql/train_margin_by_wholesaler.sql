-- Commission less the equal shares of the bookings' acquirer fees, line by line.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur, strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS d, conversion_rate AS rate
  FROM exchange_rates
  WHERE conversion_type = 'Corporate' AND upper(trim(to_currency)) = 'IDR' AND conversion_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cur, d ORDER BY last_update_date DESC, rate_id DESC) = 1),
p AS (
  SELECT payment_id, invoice_id, upper(trim(currency)) AS currency, (updated_at AT TIME ZONE 'UTC')::DATE AS day, amount
  FROM payments WHERE upper(trim(status)) = 'CAPTURED'
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq) = 1),
f AS (
  SELECT DISTINCT ON (fee_id) payment_id, upper(trim(currency)) AS currency, strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE AS day,
         fee_amount AS amount FROM payment_fees),
m AS (SELECT upper(trim(fulfillment_id)) AS fid, arg_max(wholesaler_code, sheet_row) AS code FROM fulfillment_map GROUP BY 1),
i AS (SELECT booking_id, f.currency, f.day, f.amount FROM f JOIN p USING (payment_id) JOIN invoices v ON v.invoice_id = p.invoice_id),
c AS (SELECT booking_id, sum(amount::DOUBLE * CASE WHEN i.currency = 'IDR' THEN 1.0 ELSE rate END) AS fees FROM i ASOF LEFT JOIN r ON i.currency = r.cur AND i.day >= r.d GROUP BY 1),
l AS (SELECT s.*, count(*) OVER (PARTITION BY pd_booking_id) AS n FROM train_sales s)
SELECT strftime(purchase_delivery_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, m.code AS wholesaler_code, count(*) AS lines,
       sum(total_amount_idr)::DECIMAL(28, 2) AS total_amount_idr, sum(provider_commission_idr)::DECIMAL(28, 2) AS commission_idr,
       coalesce(sum(fees / n), 0) AS fees_idr, sum(provider_commission_idr)::DOUBLE - coalesce(sum(fees / n), 0) AS margin_idr
FROM l LEFT JOIN m ON upper(trim(l.fulfillment_id)) = m.fid LEFT JOIN c ON c.booking_id = l.pd_booking_id
GROUP BY 1, 2
