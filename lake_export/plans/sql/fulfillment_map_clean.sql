-- One row per normalised fulfillment id: last sheet row's wholesaler, entries, conflict flag.
SELECT upper(trim(fulfillment_id)) AS fulfillment_id,
       trim(arg_max(wholesaler_code, sheet_row)) AS wholesaler_code,
       trim(arg_max(wholesaler_name, sheet_row)) AS wholesaler_name,
       count(*) AS entries,
       count(DISTINCT wholesaler_code) > 1 AS conflict
FROM fulfillment_map
GROUP BY 1
