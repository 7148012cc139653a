SELECT
    state,
    collection_week,
    hospital_pk,
    covid AS covid_beds,
    round_even(covid - lag(covid) OVER in_order, 0) AS covid_cases_change
FROM {{window_rows}} JOIN hospital USING (hospital_pk)
WHERE state IS NOT NULL
WINDOW in_order AS (PARTITION BY state ORDER BY collection_week, hospital_pk, covid NULLS FIRST)
