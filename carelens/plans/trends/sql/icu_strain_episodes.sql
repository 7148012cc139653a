WITH strained AS (
    SELECT
        *,
        report_week - 7 IS DISTINCT FROM lag(report_week) OVER in_order AS starts
    FROM {{hospital_weeks}}
    WHERE round(occupancy, 6) >= 90
    WINDOW in_order AS (PARTITION BY hospital_pk ORDER BY report_week)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY hospital_pk ORDER BY report_week) AS episode
    FROM strained
)
SELECT
    hospital_pk,
    min(report_week) AS start_week,
    max(report_week) AS end_week,
    count(*)::INT AS week_count,
    max(occupancy) AS peak_occupancy
FROM numbered
GROUP BY hospital_pk, episode
