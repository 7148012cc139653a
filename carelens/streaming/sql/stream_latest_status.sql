SELECT
    hospital_pk,
    collection_week,
    line_id,
    adult_beds,
    icu_beds,
    icu_used AS icu_beds_used,
    covid AS covid_beds,
    max(collection_week) OVER () - collection_week > 29 AS silent
FROM {{usable_lines}}
WHERE collection_week <= file_date
QUALIFY row_number() OVER (
    PARTITION BY hospital_pk ORDER BY collection_week DESC, file_date DESC, line_id DESC
) = 1
