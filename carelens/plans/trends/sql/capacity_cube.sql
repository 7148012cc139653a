SELECT
    collection_week,
    ['state_type', 'state', 'type', 'all'][grouping(state, hospital_type) + 1] AS grain,
    state,
    hospital_type,
    count(DISTINCT hospital_pk) AS hospitals,
    count(*) AS record_count,
    coalesce(sum(adult_beds), 0) AS adult_beds,
    coalesce(sum(icu_beds), 0) AS icu_beds,
    coalesce(sum(icu_used), 0) AS icu_beds_used,
    coalesce(sum(covid), 0) AS covid_beds
FROM {{weekly_rows}} LEFT JOIN hospital USING (hospital_pk)
GROUP BY collection_week, CUBE (state, hospital_type)
