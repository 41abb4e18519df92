-- Balances of each report day against those of the day before it.
WITH d AS (SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS prev FROM (SELECT DISTINCT report_date FROM receivable_aging)),
b AS (SELECT loan_id, report_date, max(outstanding_principal_amount_customer)::BIGINT AS v FROM receivable_aging GROUP BY ALL HAVING v IS NOT NULL),
x AS (
  SELECT coalesce(n.report_date, o.report_date) AS report_date, o.v AS was, n.v AS now
  FROM (SELECT b.* FROM b) n
  FULL JOIN (SELECT loan_id, d.report_date, v FROM b JOIN d ON d.prev = b.report_date) o USING (loan_id, report_date))
SELECT d.report_date, coalesce(sum(was), 0)::BIGINT AS opening, coalesce(sum(now) FILTER (was IS NULL), 0)::BIGINT AS opened,
       coalesce(sum(now - was) FILTER (now > was), 0)::BIGINT AS increased, coalesce(sum(was - now) FILTER (now < was), 0)::BIGINT AS repaid,
       coalesce(sum(was) FILTER (now IS NULL), 0)::BIGINT AS closed, coalesce(sum(now), 0)::BIGINT AS closing
FROM d LEFT JOIN x USING (report_date) GROUP BY 1
