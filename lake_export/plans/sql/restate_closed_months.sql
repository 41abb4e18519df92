-- Receipts per month as its books closed (one search per month) and as all rows tell it.
WITH c AS (
  SELECT DISTINCT payment_id, change_seq, upper(trim(currency)) AS currency, amount,
         date_trunc('month', updated_at AT TIME ZONE 'UTC')::DATE AS month, strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE AS landed
  FROM payments WHERE upper(trim(status)) = 'CAPTURED'),
m AS (SELECT DISTINCT month AS books, (month + INTERVAL 1 MONTH)::DATE + 2 AS closing FROM c),
closed AS (SELECT c.*, books FROM c JOIN m ON landed <= closing
           QUALIFY row_number() OVER (PARTITION BY books, payment_id ORDER BY change_seq) = 1),
restated AS (FROM c QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq) = 1),
x AS (SELECT month, currency, 1 AS was, 0 AS is_, amount AS a, 0 AS b FROM closed WHERE month = books
      UNION ALL SELECT month, currency, 0, 1, 0, amount FROM restated)
SELECT strftime(month, '%Y-%m') AS month, currency, sum(was)::BIGINT AS closed_receipts, sum(is_)::BIGINT AS restated_receipts,
       coalesce(sum(a), 0)::DECIMAL(28, 2) AS closed_amount, coalesce(sum(b), 0)::DECIMAL(28, 2) AS restated_amount,
       (coalesce(sum(b), 0) - coalesce(sum(a), 0))::DECIMAL(28, 2) AS adjustment
FROM x GROUP BY x.month, currency
