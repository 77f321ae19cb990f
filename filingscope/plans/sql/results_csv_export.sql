-- uses: score_replies
SELECT array_to_string(list_transform(
           [company, year::VARCHAR, variable, ground_truth, extracted_values, if(match, 'True', 'False')],
           lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
               coalesce(field, ''))
       ), ',') AS record,
       count(*) AS copies
FROM score_replies GROUP BY ALL
