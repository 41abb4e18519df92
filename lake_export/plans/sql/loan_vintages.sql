-- Each cohort in each month with reports, counted anew from all snapshots up to then.
WITH l AS (SELECT loan_id, date_trunc('month', min(disbursement_date) AT TIME ZONE 'UTC')::DATE AS cohort,
                  date_trunc('month', min(report_date) FILTER (dpd > 30))::DATE AS fell FROM receivable_aging GROUP BY 1),
m AS (SELECT date_trunc('month', report_date)::DATE AS month, max(report_date) AS last FROM receivable_aging GROUP BY 1),
b AS (SELECT loan_id, report_date, max(outstanding_principal_amount_customer)::BIGINT AS v FROM receivable_aging GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS month, datediff('month', l.cohort, m.month)::INT AS age,
       count(*) AS loans, count(*) FILTER (fell <= month) AS ever_overdue, count(*) FILTER (fell <= month) / count(*) AS overdue_share,
       coalesce(sum(v), 0)::BIGINT AS outstanding
FROM l JOIN m ON m.month >= l.cohort LEFT JOIN b ON b.loan_id = l.loan_id AND b.report_date = m.last
GROUP BY l.cohort, m.month
