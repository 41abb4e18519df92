-- Each loan's latest snapshot on or before 2024-02-29, distinct values.
WITH f AS (SELECT * FROM receivable_aging WHERE report_date <= DATE '2024-02-29'),
     l AS (SELECT loan_id, max(report_date) AS d FROM f GROUP BY 1)
SELECT DISTINCT f.loan_id, f.report_date, f.dpd, f.loan_bucket,
       f.outstanding_principal_amount_customer, f.is_written_off
FROM f JOIN l ON f.loan_id = l.loan_id AND f.report_date = l.d
