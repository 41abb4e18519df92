-- The 19 sales columns of every train sales row, in their fixed order.
SELECT non_refundable_date, locale, business_model, fulfillment_id, pd_booking_id, coupon_code,
       pax_quantity, published_rate_contracting_idr, provider_commission_idr, wht_discount_idr,
       discount_or_premium_idr, unique_code_idr, coupon_amount_idr, total_amount_idr,
       transaction_fee_idr, vat_out_idr, point_redemption_idr, final_refund_status, delivery_fee_idr
FROM train_sales
