SELECT DISTINCT
    auth_id, merchant_id, dba_name, auth_timestamp, auth_timestamp::DATE AS auth_date, auth_amount,
    auth_result, decline_reason, entry_mode, card_scheme, card_bin,
    product_name AS payment_product_name, acquiring_region, country_code, chargeback_flag,
    chargeback_reason
FROM authorisations
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
