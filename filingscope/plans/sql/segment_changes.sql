-- uses: latest_replies, reply_forms
WITH this_year AS (
    SELECT company, year, @form_text(form) AS segment FROM latest_replies JOIN reply_forms USING (reply_id)
    WHERE variable = 'Business Segment' AND segment <> ''
), year_before AS (
    SELECT company, year + 1 AS year, segment FROM this_year
)
SELECT *, 'added' AS change FROM (FROM this_year EXCEPT FROM year_before) SEMI JOIN year_before USING (company, year)
UNION ALL
SELECT *, 'dropped' FROM (FROM year_before EXCEPT FROM this_year) SEMI JOIN this_year USING (company, year)
