SELECT
    fee_category, fee_type,
    count(*) AS fee_line_count,
    count(*) - count(fee_amount_eur) AS missing_amounts,
    sum(fee_amount_eur) AS total_fees_eur,
    1e4 * total_fees_eur / nullif(sum(calculated_on_amount) FILTER (fee_amount_eur IS NOT NULL), 0)
        AS effective_rate_bps,
    1e2 * total_fees_eur / nullif(sum(total_fees_eur) OVER (), 0) AS fee_share_pct
FROM fee_lines
GROUP BY fee_category, fee_type
