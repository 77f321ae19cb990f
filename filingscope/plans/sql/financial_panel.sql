-- uses: latest_replies, reply_values
WITH figures AS (
    SELECT company, year,
           arg_min(number, pos) FILTER (variable = 'Total Revenues' AND isfinite(number)) AS revenue,
           arg_min(number, pos) FILTER (variable = 'Net Income' AND isfinite(number)) AS net_income,
           count(DISTINCT form) FILTER (variable = 'Business Segment' AND @form_text(form) <> '')::INT AS segments
    FROM latest_replies LEFT JOIN (SELECT *, @form_number(form) AS number FROM reply_values) USING (reply_id)
    GROUP BY ALL
)
SELECT f.*, f.net_income / nullif(f.revenue, 0) AS net_margin, f.revenue / nullif(p.revenue, 0) - 1 AS revenue_growth
FROM figures f LEFT JOIN figures p ON p.company = f.company AND p.year = f.year - 1
