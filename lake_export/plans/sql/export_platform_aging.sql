-- Platform aging rows with a report day from 2024-01-10 to 2024-01-12.
SELECT * FROM platform_aging
WHERE try_strptime(report_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-10' AND DATE '2024-01-12'
