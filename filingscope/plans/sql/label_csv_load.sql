WITH files AS (
    SELECT upload_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
           coalesce(lines[1] = 'company,year,variable,value', false) AS headed
    FROM label_uploads
), numbered AS (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files WHERE headed
), checked AS (
    SELECT upload_id, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           ) AS fields,
           CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){4}') THEN 'bad_fields'
                WHEN '' IN (fields[1], fields[3]) OR NOT regexp_full_match(fields[2], '[0-9]{4}') THEN 'bad_key'
                ELSE 'ok' END AS status
    FROM numbered WHERE line_no > 1 AND line <> ''
)
SELECT upload_id, line_no, status, fields[1] AS company, try_cast(fields[2] AS INT) AS year, fields[3] AS variable,
       nullif(fields[4], '') AS value
FROM checked WHERE status = 'ok'
UNION ALL BY NAME SELECT upload_id, line_no, status FROM checked WHERE status <> 'ok'
UNION ALL BY NAME SELECT upload_id, 1 AS line_no, 'bad_header' AS status FROM files WHERE NOT headed
