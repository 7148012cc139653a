SELECT
    collection_week,
    hospital_type,
    avg(utilization) FILTER (isfinite(utilization)) AS hospital_utilization
FROM (SELECT *, coverage / nullif(adult_beds, 0) * 100 AS utilization FROM {{window_rows}})
JOIN hospital USING (hospital_pk)
WHERE hospital_type IS NOT NULL
GROUP BY ALL
