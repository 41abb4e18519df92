-- Invoices and amounts per scalar promo.code of valid metadata JSON.
WITH v AS (SELECT amount, CASE WHEN json_valid(metadata) THEN metadata END AS doc FROM invoices),
m AS (
  SELECT amount,
         CASE WHEN json_type(doc, '$.promo.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(doc, '$.promo.code') END AS promo_code
  FROM v)
SELECT promo_code, count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS amount FROM m WHERE promo_code IS NOT NULL GROUP BY 1
