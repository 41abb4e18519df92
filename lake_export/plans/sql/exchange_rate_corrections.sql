-- Pair, type and day entered more than once: the earliest and the latest entry's rate.
WITH r AS (
  SELECT upper(trim(from_currency)) AS from_currency, upper(trim(to_currency)) AS to_currency, conversion_type,
         strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS conversion_day,
         conversion_rate, last_update_date, rate_id
  FROM exchange_rates
  WHERE conversion_rate IS NOT NULL)
SELECT from_currency, to_currency, conversion_type, conversion_day, count(*) AS entries,
       arg_min({'r': conversion_rate}, (last_update_date, rate_id)).r AS superseded_rate,
       arg_max({'r': conversion_rate}, (last_update_date, rate_id)).r AS corrected_rate
FROM r
GROUP BY ALL
HAVING count(*) > 1
