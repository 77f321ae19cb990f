-- uses: formed_labels
SELECT DISTINCT company, year, variable, form FROM formed_labels WHERE form IS NOT NULL
