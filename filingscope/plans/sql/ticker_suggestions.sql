-- uses: first_entries
WITH typed AS (
    SELECT upper(q.company) AS company, count(DISTINCT request_id) AS requests FROM filing_requests q
    WHERE upper(q.company) NOT IN (SELECT ticker FROM first_entries) GROUP BY 1
), readings AS (
    SELECT ticker, entry_pos, unnest(['ticker', 'title']) AS matched_on,
           regexp_replace(upper(unnest([ticker, title])), '[^\p{L}\p{N}]', '', 'g') AS skeleton
    FROM first_entries
)
SELECT company, requests, arg_min(ticker, entry_pos) AS suggestion, matched_on, count(*) - 1 AS alternatives
FROM typed JOIN readings ON skeleton = regexp_replace(company, '[^\p{L}\p{N}]', '', 'g') AND skeleton <> ''
GROUP BY company, requests, matched_on QUALIFY matched_on = min(matched_on) OVER (PARTITION BY company)
