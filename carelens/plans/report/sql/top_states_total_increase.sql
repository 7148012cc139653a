WITH totals AS (
    SELECT state, collection_week, coalesce(sum(covid::DECIMAL(38, 6)), 0) AS total
    FROM {{window_rows}} JOIN hospital USING (hospital_pk)
    WHERE state IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT state, round_even((total - lag(total) OVER in_order)::DOUBLE, 0) AS change
    FROM totals
    WINDOW in_order AS (PARTITION BY state ORDER BY collection_week)
)
SELECT
    state,
    sum(change) AS covid_cases_change,
    row_number() OVER (ORDER BY sum(change) DESC, state)::INT AS state_rank
FROM changes
WHERE change IS NOT NULL
GROUP BY state
QUALIFY state_rank <= 10
