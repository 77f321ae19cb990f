-- uses: offline_results
SELECT company, year,
       concat(if(match, '[PASS] ', '[FAIL] '), translate(variable, E'\r\n', '  '),
              E'\n    Ground Truth     : ', translate(ground_truth, E'\r\n', '  '),
              E'\n    Extracted Values : ', translate(extracted_values, E'\r\n', '  ')) AS entry
FROM offline_results
UNION ALL
SELECT company, year,
       printf('Overall accuracy: %d/%d (%.1f%%)', matched, total, round_even(1000 * matched / total, 0) / 10)
FROM (SELECT company, year, count(*) FILTER (match) AS matched, count(*) AS total FROM offline_results GROUP BY ALL)
