SELECT
    hospital_pk,
    hospital_name,
    count(*) AS snapshots,
    max(snapshot_date) AS rating_date,
    last(rating ORDER BY snapshot_date) AS rating
FROM {{load_ratings}} LEFT JOIN {{load_hospitals}} USING (hospital_pk)
GROUP BY ALL
