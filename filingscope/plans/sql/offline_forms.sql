-- uses: offline_extractions
SELECT DISTINCT filing_id, variable, @canonical_form(answer) AS form
FROM (SELECT filing_id, variable, unnest(answers) AS answer FROM offline_extractions)
