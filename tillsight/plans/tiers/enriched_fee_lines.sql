SELECT DISTINCT
    line.* EXCLUDE (posted_at), auth_timestamp::DATE AS auth_date, entry_mode, card_scheme,
    payment_product_id, merchant_segment, acquiring_region, mcc
FROM fee_lines line
JOIN merchants USING (merchant_id)
JOIN authorisations USING (auth_id)
