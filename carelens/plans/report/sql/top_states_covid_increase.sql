WITH changes AS (
    SELECT state, round_even(covid - lag(covid) OVER in_order, 0) AS change
    FROM {{window_rows}} JOIN hospital USING (hospital_pk)
    WHERE state IS NOT NULL
    WINDOW in_order AS (PARTITION BY state ORDER BY collection_week, hospital_pk, covid NULLS FIRST)
)
SELECT
    state,
    sum(change) AS covid_cases_change,
    row_number() OVER (ORDER BY sum(change) DESC, state)::INT AS state_rank
FROM changes
WHERE change IS NOT NULL
GROUP BY state
QUALIFY state_rank <= 10
