-- First written-off report day of each loan, with the smallest dpd of that day.
WITH t AS (SELECT * FROM receivable_aging WHERE lower(trim(is_written_off)) IN ('y', 'yes', 'true')),
     f AS (SELECT loan_id, min(report_date) AS d FROM t GROUP BY 1)
SELECT f.loan_id, f.d AS first_report_date, min(t.dpd) AS dpd
FROM f JOIN t ON t.loan_id = f.loan_id AND t.report_date = f.d
GROUP BY 1, 2
