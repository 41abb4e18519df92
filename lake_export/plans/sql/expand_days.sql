-- One row per sales line and UTC day from purchase delivery to the non-refundable date.
SELECT sales_line_id, d::DATE AS day FROM (
  SELECT sales_line_id,
         unnest(generate_series((purchase_delivery_timestamp AT TIME ZONE 'UTC')::DATE,
                                (non_refundable_date AT TIME ZONE 'UTC')::DATE, INTERVAL 1 DAY)) AS d
  FROM train_sales
  WHERE purchase_delivery_timestamp IS NOT NULL AND non_refundable_date IS NOT NULL)
