-- A hospital's rows with the same nearest Friday, averaged.
SELECT *, icu_used / nullif(icu_beds, 0) * 100 AS occupancy
FROM (
    SELECT
        hospital_pk,
        collection_week + ((8 - dayofweek(collection_week)) % 7 - 3)::INT AS report_week,
        count(*) AS source_rows,
        avg(COLUMNS(* EXCLUDE (hospital_pk, collection_week)))
    FROM {{weekly_rows}}
    GROUP BY 1, 2
)
