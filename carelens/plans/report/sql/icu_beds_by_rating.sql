SELECT rating, avg(icu_beds) AS avg_total_icu_beds, avg(icu_used) AS avg_used_icu_beds
FROM {{window_rows}} JOIN quality USING (hospital_pk)
WHERE rating IS NOT NULL
GROUP BY rating
