-- Daily rates per pair and type over 2023-10-01 to 2024-03-31, carrying the last known rate.
WITH r AS (
  SELECT upper(trim(from_currency)) AS f, upper(trim(to_currency)) AS t, conversion_type AS ty,
         strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS d, conversion_rate, last_update_date, rate_id
  FROM exchange_rates WHERE conversion_rate IS NOT NULL),
b AS (SELECT * FROM r
      QUALIFY row_number() OVER (PARTITION BY f, t, ty, d ORDER BY last_update_date DESC, rate_id DESC) = 1),
days AS (SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day),
g AS (SELECT DISTINCT f, t, ty FROM b),
gd AS (SELECT g.f, g.t, g.ty, days.day FROM g CROSS JOIN days)
SELECT gd.f AS from_currency, gd.t AS to_currency, gd.ty AS conversion_type, gd.day,
       b.conversion_rate, b.d AS rate_day
FROM gd ASOF JOIN b ON gd.f = b.f AND gd.t = b.t AND gd.ty = b.ty AND gd.day >= b.d
