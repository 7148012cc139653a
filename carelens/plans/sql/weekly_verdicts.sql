-- Each capacity line with its outcome for the weekly table.
WITH lines AS {{weekly_lines}}
SELECT
    *,
    'weekly_info' AS table_name,
    CASE
        WHEN hospital_pk IS NULL OR collection_week IS NULL THEN 'rejected'
        WHEN EXISTS (
            FROM weekly_info AS old
            WHERE old.hospital_pk = line.hospital_pk AND old.collection_week = line.collection_week
        ) OR EXISTS (
            FROM lines AS old
            WHERE old.hospital_pk = line.hospital_pk AND old.collection_week = line.collection_week
                AND old.file_date < line.file_date AND old.bad_metric IS NULL
        ) THEN 'duplicate'
        WHEN bad_metric IS NOT NULL THEN 'rejected'
        ELSE 'inserted'
    END AS outcome
FROM lines AS line
