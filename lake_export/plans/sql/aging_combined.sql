-- Both aging datasets converted to one typed layout.
SELECT 'a' AS source, loan_id, report_date::DATE AS report_date, customer_id::VARCHAR AS customer_id,
       dpd::INT AS dpd, loan_bucket, outstanding_principal_amount_customer::BIGINT AS principal,
       CASE WHEN lower(trim(is_written_off)) IN ('y', 'yes', 'true') THEN true
            WHEN lower(trim(is_written_off)) IN ('n', 'no', 'false') THEN false END AS is_written_off
FROM receivable_aging
UNION ALL
SELECT 'b', loan_id, try_strptime(report_date, '%Y%m%d')::DATE, customer_id::VARCHAR,
       CASE WHEN regexp_full_match(trim(dpd), '[0-9]+') THEN TRY_CAST(trim(dpd) AS INT) END,
       loan_bucket, outstanding_principal_amount_customer::BIGINT, is_written_off
FROM platform_aging
