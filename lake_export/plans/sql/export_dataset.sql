-- Exported rows and key range per preset for 2024-01-10 to 2024-01-12.
SELECT 'exchange_rates' AS dataset, count(*) AS row_count,
       min(conversion_date_date)::VARCHAR AS min_key, max(conversion_date_date)::VARCHAR AS max_key
FROM exchange_rates WHERE conversion_date_date BETWEEN 20240110 AND 20240112
UNION ALL
SELECT 'invoices', count(*), min(created_at_date)::VARCHAR, max(created_at_date)::VARCHAR
FROM invoices WHERE created_at_date BETWEEN 20240110 AND 20240112
UNION ALL
SELECT 'payments', count(*), min(created_at_date)::VARCHAR, max(created_at_date)::VARCHAR
FROM payments WHERE created_at_date BETWEEN 20240110 AND 20240112
UNION ALL
SELECT 'payment_fees', count(*), min(created_at_date)::VARCHAR, max(created_at_date)::VARCHAR
FROM payment_fees WHERE created_at_date BETWEEN 20240110 AND 20240112
UNION ALL
SELECT 'delivery_items', count(*), min(created_at_date), max(created_at_date)
FROM delivery_items
WHERE try_strptime(created_at_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
UNION ALL
SELECT 'refunds', count(*), strftime(min(try_strptime(refund_time_date, '%Y-%m-%d')), '%Y%m%d'),
       strftime(max(try_strptime(refund_time_date, '%Y-%m-%d')), '%Y%m%d')
FROM refunds
WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
UNION ALL
SELECT 'receivable_aging', count(*), strftime(min(report_date), '%Y%m%d'), strftime(max(report_date), '%Y%m%d')
FROM receivable_aging WHERE report_date BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
UNION ALL
SELECT 'platform_aging', count(*), min(report_date), max(report_date)
FROM platform_aging
WHERE try_strptime(report_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
UNION ALL
SELECT 'train_sales', count(*), NULL, NULL FROM train_sales
UNION ALL
SELECT 'fulfillment_map', count(*), NULL, NULL FROM fulfillment_map
