-- Counts of consecutive status pairs per payment, replays once, statuses normalised.
WITH c AS (SELECT DISTINCT payment_id, change_seq, upper(trim(status)) AS status FROM payments),
s AS (SELECT lag(status) OVER (PARTITION BY payment_id ORDER BY change_seq) AS from_status, status AS to_status FROM c)
SELECT from_status, to_status, count(*) AS transitions FROM s GROUP BY ALL
