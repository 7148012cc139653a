-- Every capacity line with typed cells, withheld figures as null, and its first unreadable metric.
WITH text AS (
    SELECT
        line_id,
        file_date,
        if(list_contains(tokens, hospital_pk), NULL, hospital_pk) AS hospital_pk,
        if(list_contains(tokens, collection_week), NULL, collection_week) AS week_text,
        if(list_contains(tokens, geocoded_hospital_address), NULL, geocoded_hospital_address)
            AS hospital_geocode
    FROM weekly_feed, {{missing_tokens}}
),
cells AS (
    SELECT *, if(number >= 0, number, NULL) AS figure
    FROM {{weekly_cells}} LEFT JOIN {{metric_names}} USING (name)
),
numbers AS (
    SELECT
        line_id,
        max(figure) FILTER (place = 1) AS all_adult_hospital_beds_7_day_avg,
        max(figure) FILTER (place = 2) AS all_pediatric_inpatient_beds_7_day_avg,
        max(figure) FILTER (place = 3) AS all_adult_hospital_inpatient_bed_occupied_7_day_coverage,
        max(figure) FILTER (place = 4) AS all_pediatric_inpatient_bed_occupied_7_day_avg,
        max(figure) FILTER (place = 5) AS total_icu_beds_7_day_avg,
        max(figure) FILTER (place = 6) AS icu_beds_used_7_day_avg,
        max(figure) FILTER (place = 7) AS inpatient_beds_used_covid_7_day_avg,
        max(figure) FILTER (place = 8) AS staffed_icu_adult_patients_confirmed_covid_7_day_avg,
        arg_min(name, place) FILTER (number IS NULL) AS bad_metric,
        arg_min(cell, place) FILTER (number IS NULL) AS bad_metric_text,
        max(number) FILTER (name = 'fips_code') AS fips_code,
        max(cell) FILTER (name = 'fips_code' AND number IS NULL) AS bad_fips_text
    FROM cells
    GROUP BY line_id
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(week_text, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') AND week_text >= '0001'
        THEN try_cast(replace(week_text, '/', '-') AS DATE)
    END AS collection_week,
    all_adult_hospital_beds_7_day_avg AS adult_beds,
    total_icu_beds_7_day_avg AS icu_beds,
    icu_beds_used_7_day_avg AS icu_used,
    inpatient_beds_used_covid_7_day_avg AS covid
FROM text LEFT JOIN numbers USING (line_id)
