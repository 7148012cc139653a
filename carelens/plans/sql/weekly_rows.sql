-- The stored weekly rows with NaN as null, and each metric also under a short name.
SELECT
    *,
    all_adult_hospital_beds_7_day_avg AS adult_beds,
    all_pediatric_inpatient_beds_7_day_avg AS pediatric_beds,
    all_adult_hospital_inpatient_bed_occupied_7_day_coverage AS coverage,
    all_pediatric_inpatient_bed_occupied_7_day_avg AS pediatric_used,
    total_icu_beds_7_day_avg AS icu_beds,
    icu_beds_used_7_day_avg AS icu_used,
    inpatient_beds_used_covid_7_day_avg AS covid,
    staffed_icu_adult_patients_confirmed_covid_7_day_avg AS covid_icu
FROM (
    SELECT
        hospital_pk,
        collection_week,
        CASE WHEN NOT isnan(COLUMNS('7_day')) THEN COLUMNS('7_day') END
    FROM weekly_info
)
