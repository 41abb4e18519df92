-- Distinct snapshot rows summed per report day and bucket.
WITH d AS (SELECT DISTINCT * FROM receivable_aging)
SELECT report_date, loan_bucket,
       count(DISTINCT loan_id) AS loans,
       sum(outstanding_principal_amount_customer::BIGINT)::BIGINT AS principal,
       sum(outstanding_late_fee_customer::BIGINT)::BIGINT AS late_fee
FROM d
GROUP BY 1, 2
