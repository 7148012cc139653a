WITH delays AS (
    SELECT collection_week, (min(file_date) - collection_week)::INT AS delay
    FROM {{weekly_lines}}
    WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL
    GROUP BY hospital_pk, collection_week
)
SELECT
    collection_week,
    count(*) AS hospitals,
    count(*) FILTER (delay > 7) AS late_hospitals,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay_days,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_days,
    max(delay) AS max_delay_days
FROM delays
GROUP BY collection_week
