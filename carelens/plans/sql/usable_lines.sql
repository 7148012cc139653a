-- The capacity lines with an id, a week and no unreadable metric, marking each key's first and last.
SELECT
    *,
    row_number() OVER (same_key ORDER BY file_date, line_id) = 1 AS is_first,
    row_number() OVER (same_key ORDER BY file_date DESC, line_id DESC) = 1 AS is_last
FROM {{weekly_lines}}
WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL AND bad_metric IS NULL
WINDOW same_key AS (PARTITION BY hospital_pk, collection_week)
