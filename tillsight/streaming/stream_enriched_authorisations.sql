SELECT DISTINCT
    auth_id, merchant_id, auth_timestamp, auth_timestamp::DATE AS auth_date, auth_amount,
    auth_result, chargeback_flag, dba_name, merchant_segment, risk_tier, acquiring_region,
    product_name AS payment_product_name, channel AS payment_channel
FROM authorisations
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
