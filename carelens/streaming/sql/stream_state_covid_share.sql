SELECT
    collection_week + ahead::INT AS end_date,
    state,
    count(*) AS record_count,
    sum(adult_beds) AS total_beds,
    coalesce(sum(covid), 0) AS total_covid_cases,
    total_covid_cases / total_beds * 100 AS percent_beds_used_for_covid
FROM {{usable_lines}} JOIN hospital USING (hospital_pk), range(30) AS days (ahead)
WHERE is_first AND adult_beds > 0 AND state IS NOT NULL AND dayname(end_date) = 'Friday'
GROUP BY 1, 2
