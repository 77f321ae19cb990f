-- uses: reply_results, normalize_values
WITH units AS (
    SELECT raw_value, norm_number, regexp_extract(norm_text, '^\((.*)\)$', 1) AS inside,
           lower(regexp_extract(
               @stripped(raw_value), '(?i)(million|billion|thousand|mn|bn)([^\p{L}\p{N}_\n].*)?$', 1
           )) AS unit
    FROM normalize_values
), amounts AS (
    SELECT raw_value, coalesce(norm_number, -@spelled_number(inside))
               * CASE WHEN unit IN ('billion', 'bn') THEN 1000 WHEN unit = 'thousand' THEN 0.001 ELSE 1 END AS amount
    FROM units WHERE isfinite(amount)
)
SELECT company, year, variable, ground_truth, if(match, 'false_match', 'false_miss') AS finding,
    l.amount AS label_amount
FROM reply_results JOIN amounts l ON l.raw_value = ground_truth
LEFT JOIN reply_values USING (reply_id) LEFT JOIN amounts v ON v.raw_value = answer
GROUP BY company, year, variable, ground_truth, match, l.amount
HAVING match <> coalesce(bool_or(abs(l.amount - v.amount) <= 1e-9 * greatest(abs(l.amount), abs(v.amount))), false)
