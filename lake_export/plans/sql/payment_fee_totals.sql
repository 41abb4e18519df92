-- Fees per acquirer, day key and currency, each fee id once.
WITH f AS (SELECT DISTINCT ON (fee_id) * FROM payment_fees)
SELECT acquirer, created_at_date, currency, count(*) AS fees, count(DISTINCT payment_id) AS payments,
       sum(fee_amount)::DECIMAL(28, 2) AS fee_amount, avg(mdr_rate) AS mean_mdr_rate
FROM f
GROUP BY ALL
