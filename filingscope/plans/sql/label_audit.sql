-- uses: first_entries, formed_labels
WITH counted AS (
    SELECT company, year, variable, value, form, count(*) AS copies,
           sum(count(*)) OVER (PARTITION BY company, year, variable, form) AS alike
    FROM formed_labels GROUP BY company, year, variable, value, form
), checked AS (
    SELECT company, year, variable, value, copies,
           CASE WHEN company IS NULL OR year IS NULL OR variable IS NULL THEN 'incomplete'
                WHEN company <> upper(company) THEN 'company_case'
                WHEN company NOT IN (SELECT ticker FROM first_entries) THEN 'unknown_ticker'
                WHEN variable NOT IN (SELECT variable FROM variable_catalog) THEN 'unknown_variable'
                WHEN form IS NULL THEN 'blank_value'
                WHEN alike > 1 THEN 'repeated' END AS problem
    FROM counted
)
SELECT * FROM checked WHERE problem IS NOT NULL
