WITH moves AS (
    SELECT
        snapshot_date,
        coalesce(rating::VARCHAR, 'unrated') AS to_rating,
        lag(to_rating) OVER (PARTITION BY hospital_pk ORDER BY snapshot_date) AS from_rating
    FROM quality
)
SELECT
    snapshot_date,
    from_rating,
    to_rating,
    count(*) AS hospitals,
    hospitals / sum(hospitals) OVER (PARTITION BY snapshot_date, from_rating) AS share
FROM moves
WHERE from_rating IS NOT NULL
GROUP BY snapshot_date, from_rating, to_rating
