-- The eight metrics in their order.
SELECT * FROM (
    VALUES
    (1, 'all_adult_hospital_beds_7_day_avg'),
    (2, 'all_pediatric_inpatient_beds_7_day_avg'),
    (3, 'all_adult_hospital_inpatient_bed_occupied_7_day_coverage'),
    (4, 'all_pediatric_inpatient_bed_occupied_7_day_avg'),
    (5, 'total_icu_beds_7_day_avg'),
    (6, 'icu_beds_used_7_day_avg'),
    (7, 'inpatient_beds_used_covid_7_day_avg'),
    (8, 'staffed_icu_adult_patients_confirmed_covid_7_day_avg')
) AS metrics (place, name)
