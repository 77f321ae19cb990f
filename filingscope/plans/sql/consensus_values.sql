-- uses: reply_values
WITH mentions AS (
    SELECT * FROM parsed_replies JOIN reply_values USING (reply_id) WHERE form IS NOT NULL
), spellings AS (
    SELECT company, year, variable, form, answer AS value FROM mentions GROUP BY company, year, variable, form, answer
    QUALIFY row_number() OVER (
        PARTITION BY company, year, variable, form ORDER BY count(DISTINCT reply_id) DESC, answer
    ) = 1
)
SELECT company, year, variable, value, votes, voters
FROM spellings
JOIN (SELECT company, year, variable, form, count(DISTINCT reply_id) AS votes FROM mentions GROUP BY ALL)
    USING (company, year, variable, form)
JOIN (SELECT company, year, variable, count(*) AS voters FROM parsed_replies WHERE status = 'ok' GROUP BY ALL)
    USING (company, year, variable)
WHERE 2 * votes > voters
