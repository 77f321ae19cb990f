-- uses: resolve_filings, offline_forms
WITH sets AS (
    SELECT company, year, variable, coalesce(list(form) FILTER (isfinite(@form_number(form))), []) AS forms
    FROM resolve_filings JOIN filing_variables USING (filing_id) LEFT JOIN offline_forms USING (filing_id, variable)
    WHERE variable IN ('Total Revenues', 'Net Income') GROUP BY ALL
)
SELECT company, s.year, variable, len(s.forms)::INT AS current_values, len(p.forms)::INT AS previous_values,
       len(list_intersect(s.forms, p.forms))::INT AS shared_values,
       CASE WHEN 0 IN (current_values, previous_values) THEN 'unknown' WHEN shared_values > 0 THEN 'linked'
            ELSE 'disjoint' END AS verdict
FROM sets s JOIN sets p USING (company, variable) WHERE p.year = s.year - 1
