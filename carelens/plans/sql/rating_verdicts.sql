-- Each information line with its outcome for the rating table.
WITH lines AS (
    SELECT
        *,
        line_id = min(line_id) OVER (PARTITION BY file_date, hospital_pk, snapshot_date) AS is_first
    FROM {{quality_lines}}
)
SELECT
    *,
    'quality' AS table_name,
    CASE
        WHEN hospital_pk IS NULL THEN 'rejected'
        WHEN NOT is_first OR EXISTS (
            FROM quality AS old
            WHERE old.hospital_pk = line.hospital_pk AND old.snapshot_date = line.snapshot_date
        ) OR EXISTS (
            FROM lines AS old
            WHERE old.hospital_pk = line.hospital_pk AND old.snapshot_date = line.snapshot_date
                AND old.file_date < line.file_date AND old.is_first AND old.has_valid_rating
        ) THEN 'duplicate'
        WHEN NOT has_valid_rating THEN 'rejected'
        ELSE 'inserted'
    END AS outcome
FROM lines AS line
