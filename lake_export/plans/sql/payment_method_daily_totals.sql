-- Captured payments (current state) per method, UTC day and currency.
WITH c AS (SELECT * FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1)
SELECT lower(trim(method)) AS method, (updated_at AT TIME ZONE 'UTC')::DATE AS day,
       upper(trim(currency)) AS currency, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS amount
FROM c WHERE upper(trim(status)) = 'CAPTURED'
GROUP BY ALL
