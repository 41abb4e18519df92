-- Distinct snapshot rows whose stored bucket is not the bucket of their dpd.
WITH d AS (SELECT DISTINCT loan_id, report_date, dpd, loan_bucket FROM receivable_aging WHERE dpd IS NOT NULL),
b AS (SELECT *, CASE WHEN dpd <= 0 THEN 'Current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
                     WHEN dpd <= 90 THEN '61-90' ELSE '>90' END AS expected_bucket FROM d)
SELECT * FROM b WHERE loan_bucket IS DISTINCT FROM expected_bucket
