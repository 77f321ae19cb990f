-- uses: label_forms, reply_forms
WITH own_latest AS (
    SELECT * FROM parsed_replies
    QUALIFY row_number() OVER (PARTITION BY company, year, variable, model ORDER BY replied_at DESC, reply_id DESC) = 1
), verdicts AS (
    SELECT company, year, variable, l.form, model, f.form IS NOT NULL AS hit
    FROM own_latest JOIN label_forms l USING (company, year, variable) LEFT JOIN reply_forms f USING (reply_id, form)
)
SELECT a.model AS model_a, b.model AS model_b, variable, count(*) FILTER (a.hit AND b.hit) AS both_match,
       count(*) FILTER (a.hit > b.hit) AS only_a, count(*) FILTER (a.hit < b.hit) AS only_b,
       count(*) FILTER (NOT (a.hit OR b.hit)) AS neither
FROM verdicts a JOIN verdicts b USING (company, year, variable, form) WHERE a.model < b.model GROUP BY ALL
