WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hospital_pk ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY hospital_pk, rating ORDER BY snapshot_date) AS run
    FROM quality
)
SELECT
    hospital_pk,
    min(snapshot_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY hospital_pk ORDER BY valid_from) AS valid_to,
    rating,
    count(*) AS snapshots
FROM numbered
GROUP BY hospital_pk, rating, run
