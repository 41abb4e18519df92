-- Every refunds column in stored order.
SELECT * FROM refunds
