SELECT *,
    total_fees_eur::DOUBLE * if(fee_basis_volume_eur = 0, 0, 1e4 / fee_basis_volume_eur)
        AS effective_rate_bps
FROM (
    SELECT
        merchant_id,
        date_trunc('month', auth_timestamp)::DATE AS auth_month,
        coalesce(fee_type, 'Unclassified') AS fee_type,
        fee_category,
        count(*) AS fee_line_count,
        sum(fee_amount_eur) AS total_fees_eur,
        sum(if(fee_category = 'Pass-through', 0, fee_amount_eur)) AS net_fee_revenue_eur,
        sum(calculated_on_amount) AS fee_basis_volume_eur
    FROM fee_lines
    JOIN (SELECT DISTINCT auth_id, auth_timestamp FROM authorisations) USING (auth_id)
    GROUP BY ALL
)
