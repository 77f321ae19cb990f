-- uses: label_csv_load
WITH newest AS (
    SELECT company, year, variable, value, upload_id
    FROM label_csv_load JOIN label_uploads USING (upload_id) WHERE status = 'ok'
    QUALIFY rank() OVER (PARTITION BY company, year, variable ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT * FROM newest
UNION ALL SELECT *, NULL FROM ground_truth ANTI JOIN newest USING (company, year, variable)
