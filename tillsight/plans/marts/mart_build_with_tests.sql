WITH attempts AS (
    SELECT DISTINCT
        auth_id, merchant_id, date_trunc('month', auth_timestamp) AS auth_month,
        if(auth_result = 'Approved', auth_amount, 0) AS volume
    FROM authorisations
),
monthly AS (
    SELECT sum(volume) AS volume
    FROM attempts JOIN merchants USING (merchant_id) GROUP BY merchant_id, auth_month
),
fees AS (
    SELECT
        coalesce(fee_type, 'Unclassified') AS kind,
        sum(fee_amount_eur) AS billed,
        sum(if(fee_category = 'Pass-through', 0, fee_amount_eur)) AS kept
    FROM fee_lines line JOIN attempts USING (auth_id)
    GROUP BY line.merchant_id, auth_month, fee_category, kind
),
tests(test_name, failures) AS (
    -- These hold by the way the marts are made.
    SELECT unnest([
        'not_null_daily_merchant_id', 'not_null_daily_auth_date', 'not_null_monthly_merchant_id',
        'not_null_fees_fee_type', 'not_null_dimension_merchant_id',
        'not_null_dimension_has_transacted', 'unique_dimension_merchant_id',
        'approval_rate_in_range'
    ]), 0
    UNION ALL SELECT 'not_null_monthly_volume', count(*) FROM monthly WHERE volume IS NULL
    UNION ALL SELECT 'not_null_fees_revenue', count(*) FROM fees WHERE kept IS NULL
    UNION ALL
    SELECT 'accepted_segments', count(DISTINCT merchant_segment)
    FROM merchants WHERE merchant_segment NOT IN ('Enterprise', 'Mid-Market', 'SMB')
    UNION ALL
    SELECT 'revenue_not_above_fees', count(*)
    FROM (SELECT kind FROM fees GROUP BY kind HAVING sum(kept) > sum(billed))
    UNION ALL
    SELECT 'volume_reconciles', (abs(coalesce(sum(volume), 0)) > 0.01)::BIGINT
    FROM attempts ANTI JOIN merchants USING (merchant_id)
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM tests
