-- Refunds in rupiah at the corporate rate of the latest rate day on or before the refund's UTC day.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur, strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS d,
         conversion_rate, last_update_date, rate_id
  FROM exchange_rates
  WHERE conversion_type = 'Corporate' AND upper(trim(to_currency)) = 'IDR' AND conversion_rate IS NOT NULL),
x AS (
  SELECT f.refund_id, f.refund_amount, f.currency,
         (SELECT r.conversion_rate FROM r
          WHERE r.cur = upper(trim(f.currency)) AND r.d <= (f.refund_time AT TIME ZONE 'UTC')::DATE
          ORDER BY r.d DESC, r.last_update_date DESC, r.rate_id DESC LIMIT 1) AS found
  FROM refunds f),
y AS (
  SELECT refund_id, refund_amount,
         CASE WHEN currency IS NULL THEN NULL WHEN upper(trim(currency)) = 'IDR' THEN 1.0 ELSE found END AS rate
  FROM x)
SELECT refund_id, rate, refund_amount::DOUBLE * rate AS refund_amount_idr FROM y
