-- Each information line with its outcome for the hospital table.
WITH lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_date, hospital_pk) AS is_first
    FROM {{quality_lines}}
)
SELECT
    *,
    'hospital' AS table_name,
    CASE
        WHEN hospital_pk IS NULL THEN 'rejected'
        WHEN NOT is_first OR hospital_pk IN (SELECT hospital_pk FROM hospital) OR EXISTS (
            FROM lines AS old
            WHERE old.hospital_pk = line.hospital_pk
                AND old.file_date < line.file_date AND old.is_first AND old.bad_zip_text IS NULL
        ) THEN 'duplicate'
        WHEN bad_zip_text IS NOT NULL THEN 'rejected'
        ELSE 'inserted'
    END AS outcome
FROM lines AS line
