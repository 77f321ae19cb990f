-- uses: clean_sections, resolve_filings
WITH sentences AS (
    SELECT filing_id, section_pos, unnest(parts) AS sentence, unnest(range(len(parts))) AS sentence_pos
    FROM (SELECT *, string_split(text, '. ') AS parts FROM clean_sections WHERE kept)
), dated AS (
    SELECT *, try_cast(regexp_extract(sentence, '(?i)fiscal ([0-9]{4})($|[^0-9])', 1) AS INT) AS fiscal_year,
           unnest(['Total Revenues', 'Net Income']) AS variable
    FROM sentences WHERE fiscal_year IS NOT NULL
), matches AS (
    SELECT *, unnest(regexp_extract_all(sentence, pattern)) AS whole,
           unnest(regexp_extract_all(sentence, pattern, 1)) AS figure
    FROM dated JOIN variable_catalog USING (variable)
), amounts AS (
    SELECT *, @amount_in_millions(rest) AS amount
    FROM (SELECT *, sentence[strpos(sentence, whole) + strpos(whole, figure) - 1:] AS rest FROM matches)
), reported AS (
    SELECT company, year, variable, fiscal_year, arg_min(amount, (section_pos, sentence_pos, -length(rest))) AS stated
    FROM amounts JOIN resolve_filings USING (filing_id) WHERE isfinite(amount) GROUP BY ALL
)
SELECT company, variable, fiscal_year, count(*) AS reports, min(year) AS first_year, first_amount,
       max(year) AS last_year, arg_max(stated, year) AS last_amount,
       bool_or(abs(stated - first_amount) > 1e-9 * greatest(abs(stated), abs(first_amount))) AS restated
FROM (SELECT *, arg_min(stated, year) OVER (PARTITION BY company, variable, fiscal_year) AS first_amount FROM reported)
GROUP BY ALL
