-- uses: reply_results
-- DuckDB measures edit distance in bytes, so each pair's characters are first renamed to single-byte ones.
WITH pairs AS (
    SELECT DISTINCT company, year, variable, ground_truth, answer, pos,
           @form_number(r.form) AS wanted, @form_number(v.form) AS given,
           @form_text(r.form) AS wanted_text, @form_text(v.form) AS given_text
    FROM reply_results r JOIN reply_values v USING (reply_id) WHERE NOT match
), spelled AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(wanted_text || given_text, ''))), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM pairs
)
SELECT company, year, variable, ground_truth, if(wanted IS NULL, 'text', 'number') AS kind, answer AS nearest_value,
       CASE WHEN isfinite(wanted) AND isfinite(given) THEN abs(wanted - given)
            ELSE levenshtein(translate(wanted_text, letters, bytes), translate(given_text, letters, bytes))
       END AS distance
FROM spelled WHERE distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company, year, variable, ground_truth ORDER BY round(distance, 6), pos) = 1
