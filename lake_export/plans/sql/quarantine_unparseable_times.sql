-- Rows whose created_at text is not a strict ISO zoned instant, per dataset.
SELECT 'invoices' AS dataset, invoice_id::BIGINT AS row_id, created_at FROM invoices WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL, false)
UNION ALL
SELECT 'payments' AS dataset, payment_id::BIGINT AS row_id, created_at FROM payments WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL, false)
UNION ALL
SELECT 'payment_fees' AS dataset, fee_id::BIGINT AS row_id, created_at FROM payment_fees WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL, false)
UNION ALL
SELECT 'delivery_items' AS dataset, delivery_item_id::BIGINT AS row_id, created_at FROM delivery_items WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL, false)
