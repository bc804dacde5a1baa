SELECT DISTINCT
    fee_line_id, auth_id, line.merchant_id, fee_type, fee_category, fee_amount_eur,
    auth_timestamp::DATE AS auth_date, entry_mode, card_scheme, payment_product_id
FROM fee_lines line JOIN authorisations USING (auth_id)
