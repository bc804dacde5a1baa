WITH attempts AS (
    SELECT DISTINCT *, date_trunc('month', auth_timestamp)::DATE AS auth_month FROM authorisations
),
members(source_table, source_id, merchant_id, auth_month, kind, category, is_culprit) AS (
    SELECT
        'authorisations', auth_id, merchant_id, auth_month, NULL, NULL,
        auth_result = 'Approved' AND auth_amount IS NULL
    FROM attempts SEMI JOIN merchants USING (merchant_id)
    UNION ALL
    SELECT
        'fee_lines', fee_line_id, line.merchant_id, auth_month, coalesce(fee_type, 'Unclassified'),
        fee_category, fee_amount_eur IS NULL AND fee_category IS DISTINCT FROM 'Pass-through'
    FROM fee_lines line JOIN attempts USING (auth_id)
)
SELECT
    source_table, source_id, merchant_id, auth_month,
    count(*) OVER same_group AS group_rows,
    count(*) FILTER (is_culprit) OVER same_group AS group_null_rows,
    group_rows = group_null_rows AS breaks_group
FROM members
WINDOW same_group AS (PARTITION BY source_table, merchant_id, auth_month, kind, category)
QUALIFY is_culprit
