-- Lines, passengers and amounts per purchase day and locale.
SELECT purchase_delivery_timestamp_date, locale, count(*) AS lines, sum(pax_quantity)::BIGINT AS pax,
       sum(total_amount_idr)::DECIMAL(28, 2) AS total_amount_idr,
       sum(provider_commission_idr)::DECIMAL(28, 2) AS provider_commission_idr
FROM train_sales
GROUP BY ALL
