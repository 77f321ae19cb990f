-- uses: filers, resolve_filings, offline_extractions
WITH read AS (
    SELECT filer, year, filing_id AS first_filing_id FROM filers SEMI JOIN resolve_filings USING (filing_id)
), stated AS (
    SELECT *, @canonical_form(answer) AS form
    FROM read JOIN filers USING (filer, year)
    JOIN (SELECT filing_id, variable, unnest(answers) AS answer FROM offline_extractions) USING (filing_id)
)
SELECT filer, year, variable, min(answer) AS value, first_filing_id, min(filing_id) AS stated_in,
       count(DISTINCT filing_id) AS filings
FROM stated ANTI JOIN (FROM stated WHERE filing_id = first_filing_id) USING (first_filing_id, variable, form)
WHERE form IS NOT NULL GROUP BY filer, year, variable, first_filing_id, form
