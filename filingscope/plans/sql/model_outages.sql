WITH calls AS (
    SELECT DISTINCT reply_id, model, date_trunc('minute', replied_at) AS minute, error_code FROM model_replies
), bad_minutes AS (
    SELECT model, minute, lag(minute) OVER (PARTITION BY model ORDER BY minute) AS previous
    FROM calls GROUP BY model, minute HAVING 2 * count(error_code) > count(*)
), marked AS (
    SELECT *, minute - previous > INTERVAL 30 MINUTE OR 10 <= (
        SELECT count(*) FROM calls c
        WHERE c.model = b.model AND c.minute > b.previous AND c.minute < b.minute AND c.error_code IS NULL
    ) AS begins
    FROM bad_minutes b
), stretches AS (
    SELECT model, min(minute) AS first_minute, max(minute) AS last_minute
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY model ORDER BY minute) AS stretch FROM marked)
    GROUP BY model, stretch
)
SELECT model, first_minute, last_minute, count(*) AS calls, count(error_code) AS failed
FROM stretches JOIN calls USING (model) WHERE minute BETWEEN first_minute AND last_minute
GROUP BY ALL HAVING failed >= 5 AND 2 * failed > count(*)
