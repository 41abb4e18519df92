-- Rows per dataset and day key rendered as yyyyMMdd.
SELECT 'exchange_rates' AS dataset, conversion_date_date::VARCHAR AS day_key, count(*) AS row_count
FROM exchange_rates GROUP BY 2
UNION ALL SELECT 'invoices', created_at_date::VARCHAR, count(*) FROM invoices WHERE created_at_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payments', created_at_date::VARCHAR, count(*) FROM payments WHERE created_at_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payment_fees', created_at_date::VARCHAR, count(*) FROM payment_fees WHERE created_at_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'delivery_items', created_at_date, count(*) FROM delivery_items WHERE created_at_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'refunds', strftime(try_strptime(refund_time_date, '%Y-%m-%d'), '%Y%m%d'), count(*) FROM refunds
          WHERE try_strptime(refund_time_date, '%Y-%m-%d') IS NOT NULL GROUP BY 2
UNION ALL SELECT 'receivable_aging', strftime(report_date, '%Y%m%d'), count(*) FROM receivable_aging
          WHERE report_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'platform_aging', report_date, count(*) FROM platform_aging WHERE report_date IS NOT NULL GROUP BY 2
