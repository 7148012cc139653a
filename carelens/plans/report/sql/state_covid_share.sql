SELECT
    *,
    row_number() OVER (ORDER BY round(percent_beds_used_for_covid, 6) DESC, state)::INT AS state_rank
FROM (
    SELECT
        state,
        sum(adult_beds) AS total_beds,
        avg(adult_beds) AS avg_beds,
        coalesce(sum(covid), 0) AS total_covid_cases,
        avg(covid) AS avg_covid_cases,
        total_covid_cases / total_beds * 100 AS percent_beds_used_for_covid
    FROM {{window_rows}} JOIN hospital USING (hospital_pk)
    WHERE adult_beds != 0 AND state IS NOT NULL
    GROUP BY state
)
