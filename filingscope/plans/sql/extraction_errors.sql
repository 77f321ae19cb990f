-- uses: parsed_replies
SELECT model, variable, count(*) AS replies, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'unparsable') AS unparsable,
       count(*) FILTER (status = 'ok' AND len(answers) = 0) AS no_values,
       count(*) FILTER (status = 'ok' AND echoed_variable IS NULL) AS echo_missing,
       count(*) FILTER (echoed_variable <> variable) AS echo_renamed, avg((status <> 'ok')::INT) AS error_rate
FROM parsed_replies GROUP BY ALL
