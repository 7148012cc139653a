WITH ratings AS (
    SELECT hospital_pk, rating
    FROM {{quality_lines}}
    WHERE rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, snapshot_date ORDER BY file_date, line_id) = 1
)
SELECT
    collection_week,
    rating,
    count(*) AS pairs,
    avg(icu_beds) AS avg_total_icu_beds,
    avg(icu_used) AS avg_used_icu_beds
FROM {{usable_lines}} JOIN ratings USING (hospital_pk)
WHERE is_first
GROUP BY ALL
