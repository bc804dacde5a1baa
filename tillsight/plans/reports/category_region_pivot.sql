SELECT
    mcc_description AS merchant_category,
    sum(auth_amount) FILTER (acquiring_region = 'Benelux') AS benelux_eur,
    sum(auth_amount) FILTER (acquiring_region = 'DACH') AS dach_eur,
    sum(auth_amount) FILTER (acquiring_region = 'Southern Europe') AS southern_europe_eur,
    sum(auth_amount) FILTER (acquiring_region = 'Ireland & France') AS ireland_france_eur,
    sum(auth_amount) FILTER (
        coalesce(acquiring_region, '')
            NOT IN ('Benelux', 'DACH', 'Southern Europe', 'Ireland & France')
    ) AS other_eur
FROM (SELECT DISTINCT * FROM authorisations) JOIN merchants USING (merchant_id)
WHERE auth_result = 'Approved'
GROUP BY ALL
