SELECT
    product_id, product_name, channel,
    count(DISTINCT auth_id) AS auth_attempts,
    1e2 * auth_attempts / nullif(sum(auth_attempts) OVER (), 0) AS attempt_share_pct
FROM payment_products LEFT JOIN authorisations ON product_id = payment_product_id
GROUP BY product_id, product_name, channel
