WITH listed AS (
    SELECT DISTINCT hospital_pk, snapshot_date AS day FROM {{quality_lines}} WHERE hospital_pk IS NOT NULL
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM quality_feed)
    QUALIFY previous_date IS NOT NULL
),
first_listed AS (SELECT hospital_pk, min(day) AS first_day FROM listed GROUP BY hospital_pk)
SELECT
    snapshot_date,
    hospital_pk,
    previous_date,
    CASE
        WHEN min(day) = previous_date THEN 'dropped'
        WHEN min(first_day) < snapshot_date THEN 'returned'
        ELSE 'added'
    END AS change_type
FROM steps
JOIN listed ON day IN (previous_date, snapshot_date)
JOIN first_listed USING (hospital_pk)
GROUP BY snapshot_date, hospital_pk, previous_date
HAVING count(*) = 1
