-- uses: trial_matches
WITH matches AS (
    SELECT mode, variable, copies, bool_or(mode = 'both') OVER (PARTITION BY filing_id, variable, form) AS anyway
    FROM trial_matches WHERE overlap = 50 AND top_k = 3
), parts AS (
    SELECT mode, variable, pool_size AS pool_chunks FROM trial_extractions WHERE overlap = 50 AND top_k = 3
    UNION ALL BY NAME
    SELECT unnest(['both', 'sections_only', 'keywords_only', 'neither']) AS mode, variable, copies AS labels
    FROM variable_catalog LEFT JOIN resolved_labels USING (variable)
    UNION ALL BY NAME
    SELECT mode, variable, copies AS matched, if(anyway, 0, copies) AS gained, if(anyway, -copies, 0) AS lost
    FROM matches
    UNION ALL BY NAME
    SELECT unnest(['both', 'sections_only', 'keywords_only', 'neither']) AS mode, variable, copies AS lost
    FROM matches m WHERE m.mode = 'both'
)
SELECT mode, variable, coalesce(sum(COLUMNS(* EXCLUDE (mode, variable))), 0)::BIGINT FROM parts GROUP BY ALL
