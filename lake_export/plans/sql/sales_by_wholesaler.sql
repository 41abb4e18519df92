-- Sales per wholesaler through the mapping sheet's last entry per normalised id.
WITH m AS (SELECT upper(trim(fulfillment_id)) AS fid, arg_max(wholesaler_code, sheet_row) AS code
           FROM fulfillment_map GROUP BY 1)
SELECT m.code AS wholesaler_code, count(*) AS lines, sum(total_amount_idr)::DECIMAL(28, 2) AS total_amount_idr
FROM train_sales s LEFT JOIN m ON upper(trim(s.fulfillment_id)) = m.fid
GROUP BY 1
