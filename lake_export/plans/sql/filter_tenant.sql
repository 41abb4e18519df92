-- Payment log rows of tenant 1.
SELECT * FROM payments WHERE tenant_id = 1
