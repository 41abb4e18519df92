-- Receipts, fees and paid refunds per month and original currency, in rupiah.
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
b AS (
  SELECT pd_booking_id, upper(trim(currency)) AS currency, (refund_time AT TIME ZONE 'UTC')::DATE AS day, refund_amount AS amount
  FROM refunds WHERE upper(trim(refund_status)) = 'PAID'),
i AS (SELECT 'p' AS kind, currency, day, amount FROM p UNION ALL SELECT 'f', currency, day, amount FROM f
      UNION ALL SELECT 'b', currency, day, amount FROM b),
x AS (SELECT kind, i.currency, day, amount::DOUBLE * CASE WHEN i.currency = 'IDR' THEN 1.0 ELSE rate END AS idr FROM i ASOF LEFT JOIN r ON i.currency = r.cur AND i.day >= r.d)
SELECT strftime(day, '%Y-%m') AS month, currency,
       coalesce(sum(idr) FILTER (kind = 'p'), 0) AS receipts_idr, coalesce(sum(idr) FILTER (kind = 'f'), 0) AS fees_idr,
       coalesce(sum(idr) FILTER (kind = 'b'), 0) AS refunds_idr,
       coalesce(sum(CASE kind WHEN 'p' THEN idr ELSE -idr END), 0) AS net_idr, count(*) FILTER (idr IS NULL) AS unconverted
FROM x GROUP BY ALL
