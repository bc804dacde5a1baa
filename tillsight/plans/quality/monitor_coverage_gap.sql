WITH counted(table_name, total_rows, column_name, filled) AS (
    FROM (SELECT 'merchants' AS t, count(*) AS n, count(COLUMNS(*)) FROM merchants)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'authorisations' AS t, count(*) AS n, count(COLUMNS(*)) FROM authorisations)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'fee_lines' AS t, count(*) AS n, count(COLUMNS(*)) FROM fee_lines)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'payment_products' AS t, count(*) AS n, count(COLUMNS(*)) FROM payment_products)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
)
SELECT
    table_name, column_name, total_rows,
    total_rows - filled AS null_count,
    column_name IN ('auth_amount', 'fee_amount_eur', 'fee_category') AS is_monitored,
    column_name IN ('decline_reason', 'chargeback_reason', 'fee_basis_points') AS null_by_design,
    null_count > 0 AND NOT is_monitored AND NOT null_by_design AS is_gap
FROM counted
