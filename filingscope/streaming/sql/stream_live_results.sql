-- uses: resolve_filings, filing_variables, formed_labels
WITH contexts AS (
    SELECT filing_id, variable, string_agg(text, E'\n\n---\n\n' ORDER BY rank) AS context
    FROM @pools_under_setup(resolve_filings, 500, 50, 128) WHERE rank <= 3 GROUP BY ALL
), cases AS MATERIALIZED (
    SELECT company, year, variable, filing_id, @pattern_matches(context, pattern) AS answers
    FROM resolve_filings JOIN filing_variables USING (filing_id) LEFT JOIN contexts USING (filing_id, variable)
), forms AS (
    SELECT DISTINCT company, year, variable, @canonical_form(answer) AS form
    FROM (SELECT *, unnest(answers) AS answer FROM cases)
), scores AS (
    SELECT company, year, variable, count(*) AS total, count(f.form) AS matched
    FROM formed_labels LEFT JOIN forms f USING (company, year, variable, form) GROUP BY ALL
)
SELECT company, year, variable, filing_id, coalesce(array_to_string(answers, ', '), '') AS extracted_values,
       coalesce(total, 0) AS total, coalesce(matched, 0) AS matched
FROM cases LEFT JOIN scores USING (company, year, variable)
