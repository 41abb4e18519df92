-- Ten customers with the most captured payments (current state), ties by smaller id.
WITH c AS (SELECT * FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
     k AS (SELECT customer_id, count(DISTINCT payment_id) AS n FROM c
           WHERE upper(trim(status)) = 'CAPTURED' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, customer_id))::INT AS rank, customer_id, n AS captured_payments
FROM k
ORDER BY n DESC, customer_id
LIMIT 10
