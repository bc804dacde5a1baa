SELECT DISTINCT
    auth_id, merchant_id, auth_timestamp, auth_timestamp::DATE AS auth_date, auth_amount,
    currency_code, entry_mode, auth_result, decline_reason, card_bin, card_scheme,
    chargeback_flag, chargeback_reason, dba_name, mcc, mcc_description, merchant_segment,
    risk_tier, country_code, acquiring_region, payment_product_id,
    product_name AS payment_product_name, channel AS payment_channel
FROM authorisations
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
