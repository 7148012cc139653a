SELECT
    file_date + days::INT AS end_date,
    count(*) AS line_count,
    count(*) FILTER (hospital_pk IS NULL OR collection_week IS NULL OR bad_metric IS NOT NULL)
        AS unusable_lines,
    count(*) FILTER (file_date - collection_week > 7) AS late_lines,
    count(*) FILTER (collection_week > file_date) AS future_lines
FROM {{weekly_lines}}, range(28) AS ahead (days)
WHERE dayname(end_date) = 'Friday'
GROUP BY end_date
