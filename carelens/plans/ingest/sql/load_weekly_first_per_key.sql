WITH firsts AS (
    FROM {{weekly_lines}}
    WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_date, hospital_pk, collection_week)
)
SELECT hospital_pk, collection_week, COLUMNS('7_day')
FROM firsts ANTI JOIN weekly_info USING (hospital_pk, collection_week)
WHERE bad_metric IS NULL
QUALIFY file_date = min(file_date) OVER (PARTITION BY hospital_pk, collection_week)
