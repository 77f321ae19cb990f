-- uses: score_replies
WITH lines AS (
    SELECT 'run' AS level, company || '_' || year AS group_name, count(*) FILTER (match) AS matched, count(*) AS total
    FROM score_replies GROUP BY ALL
    UNION ALL SELECT 'variable', coalesce(variable, ''), count(*) FILTER (match), count(*)
    FROM score_replies GROUP BY ALL
    UNION ALL SELECT 'year', year::VARCHAR, count(*) FILTER (match), count(*) FROM score_replies GROUP BY ALL
    UNION ALL SELECT 'all', 'all', count(*) FILTER (match), count(*) FROM score_replies
)
SELECT *, coalesce(round_even(1000 * matched / nullif(total, 0), 0) / 10, 0) AS accuracy_pct FROM lines
