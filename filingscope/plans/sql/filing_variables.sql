SELECT filing_id, variable, pattern
FROM (SELECT filing_id, unnest((SELECT list(variable) FROM variable_catalog)) AS variable FROM filings)
JOIN variable_catalog USING (variable)
