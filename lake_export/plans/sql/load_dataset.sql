-- Rows each preset's configured scan reads for 2024-01-10 to 2024-01-12 (with its padding).
SELECT 'exchange_rates' AS preset, 'exchange_rates' AS dataset, count(*) AS row_count
FROM exchange_rates WHERE conversion_date_date BETWEEN 20240109 AND 20240113
UNION ALL SELECT 'invoices', 'invoices', count(*) FROM invoices WHERE created_at_date BETWEEN 20240109 AND 20240113
UNION ALL SELECT 'payments', 'payments', count(*) FROM payments WHERE created_at_date BETWEEN 20240109 AND 20240113
UNION ALL SELECT 'payment_fees', 'payment_fees', count(*) FROM payment_fees WHERE created_at_date BETWEEN 20240109 AND 20240113
UNION ALL SELECT 'fulfillment_mapping', 'fulfillment_map', count(*) FROM fulfillment_map
UNION ALL SELECT 'train_sales', 'train_sales', count(*) FROM train_sales
UNION ALL SELECT 'delivery_items', 'delivery_items', count(*) FROM delivery_items
          WHERE try_strptime(created_at_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
UNION ALL SELECT 'refunds', 'refunds', count(*) FROM refunds
          WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-01-09' AND DATE '2024-01-13'
UNION ALL SELECT 'aging_a', 'receivable_aging', count(*) FROM receivable_aging
          WHERE report_date BETWEEN DATE '2024-01-09' AND DATE '2024-01-13'
UNION ALL SELECT 'aging_b', 'platform_aging', count(*) FROM platform_aging
          WHERE try_strptime(report_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-09' AND DATE '2024-01-13'
