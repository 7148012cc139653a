-- Each candidate for the location table with its outcome.
WITH lines AS (
    FROM {{weekly_lines}}
    QUALIFY hospital_pk IS NULL OR line_id = min(line_id) OVER (PARTITION BY file_date, hospital_pk)
)
SELECT
    *,
    'geo' AS table_name,
    CASE
        WHEN hospital_pk IS NULL THEN 'rejected'
        WHEN hospital_pk IN (SELECT hospital_pk FROM geo) OR EXISTS (
            FROM lines AS old
            WHERE old.hospital_pk = line.hospital_pk
                AND old.file_date < line.file_date AND old.bad_fips_text IS NULL
        ) THEN 'duplicate'
        WHEN bad_fips_text IS NOT NULL THEN 'rejected'
        ELSE 'inserted'
    END AS outcome
FROM lines AS line
