SELECT DISTINCT
    fee_line_id, auth_id, line.merchant_id, auth_timestamp::DATE AS auth_date, fee_type,
    fee_category, fee_amount_eur, fee_basis_points, auth_amount, auth_result, entry_mode,
    card_scheme, chargeback_flag, chargeback_reason, dba_name, mcc, mcc_description,
    merchant_segment, risk_tier, country_code, acquiring_region,
    product_name AS payment_product_name, channel AS payment_channel
FROM authorisations
JOIN merchants USING (merchant_id)
JOIN payment_products ON product_id = payment_product_id
JOIN fee_lines line USING (auth_id)
WHERE line.merchant_id IN (SELECT merchant_id FROM merchants)
