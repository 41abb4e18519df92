-- Invoice count and amount per tenant, day key and normalised currency.
SELECT tenant_id, created_at_date, upper(trim(currency)) AS currency,
       count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS amount
FROM invoices
GROUP BY ALL
