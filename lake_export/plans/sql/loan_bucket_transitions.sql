-- Bucket changes between consecutive report days of a loan (smallest bucket per day).
WITH d AS (SELECT loan_id, report_date, min(loan_bucket) AS b FROM receivable_aging GROUP BY 1, 2),
     w AS (SELECT *, lag(b) OVER (PARTITION BY loan_id ORDER BY report_date) AS p FROM d)
SELECT loan_id, report_date, p AS from_bucket, b AS to_bucket
FROM w
WHERE p IS NOT NULL AND p <> b
