-- uses: score_replies
SELECT company, year, variable, if(match, 'PASS', 'FAIL') AS status, coalesce(ground_truth, '') AS expected,
       extracted_values, count(*) FILTER (match) OVER run || '/' || count(*) OVER run AS run_score
FROM score_replies WINDOW run AS (PARTITION BY company, year)
