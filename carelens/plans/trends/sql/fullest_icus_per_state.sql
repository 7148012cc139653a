SELECT
    state,
    row_number() OVER (
        PARTITION BY state ORDER BY round(sum(icu_used) / sum(icu_beds) * 100, 6) DESC, hospital_pk
    )::INT AS hospital_rank,
    hospital_pk,
    hospital_name,
    sum(icu_used) / sum(icu_beds) * 100 AS icu_occupancy
FROM {{window_rows}} JOIN hospital USING (hospital_pk)
WHERE icu_beds > 0 AND icu_used IS NOT NULL AND state IS NOT NULL
GROUP BY state, hospital_pk, hospital_name
QUALIFY hospital_rank <= 10
