WITH loads(load_no, posted_before) AS (
    VALUES (1, TIMESTAMP '2025-09-01'), (2, TIMESTAMP '2025-10-01'), (3, TIMESTAMP 'infinity')
),
arrived AS (
    SELECT DISTINCT load_no, posted_before, auth.*, auth_timestamp::DATE AS auth_date
    FROM authorisations auth JOIN loads ON posted_at < posted_before
),
enriched AS (
    SELECT arrived.*, product_name, channel
    FROM arrived
    JOIN merchants USING (merchant_id)
    JOIN payment_products ON product_id = payment_product_id
),
lines AS (
    SELECT load_no, auth_id, auth_date, fee_amount_eur
    FROM fee_lines line SEMI JOIN merchants USING (merchant_id) JOIN arrived USING (auth_id)
    WHERE line.posted_at < posted_before
),
stored(load_no, table_name, amount) AS (
    SELECT load_no, 'enriched_authorisations', auth_amount FROM enriched
    UNION ALL
    SELECT load_no, 'enriched_fee_lines', fee_amount_eur FROM lines
    UNION ALL
    SELECT load_no, 'fact_transactions', fee_amount_eur
    FROM lines JOIN enriched USING (load_no, auth_id)
    UNION ALL
    SELECT load_no, 'daily_merchant_metrics', sum(fee_amount_eur)
    FROM (SELECT DISTINCT load_no, auth_date FROM enriched)
    LEFT JOIN lines USING (load_no, auth_date)
    GROUP BY load_no, auth_date
    UNION ALL
    SELECT
        load_no, 'payment_product_performance',
        sum(auth_amount) FILTER (auth_result = 'Approved')::DECIMAL(38, 4)
    FROM enriched
    GROUP BY load_no, product_name, channel
),
states AS (
    SELECT load_no, unnest([
        'enriched_authorisations', 'enriched_fee_lines', 'fact_transactions',
        'daily_merchant_metrics', 'payment_product_performance'
    ]) AS table_name
    FROM loads
)
SELECT
    load_no, table_name, count(stored.load_no) AS row_count, coalesce(sum(amount), 0) AS amount_eur
FROM states LEFT JOIN stored USING (load_no, table_name)
GROUP BY ALL
