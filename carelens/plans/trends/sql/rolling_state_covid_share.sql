SELECT
    end_date,
    state,
    sum(adult_beds) AS total_beds,
    coalesce(sum(covid), 0) AS total_covid_cases,
    total_covid_cases / total_beds * 100 AS percent_beds_used_for_covid,
    row_number() OVER (
        PARTITION BY end_date ORDER BY round(percent_beds_used_for_covid, 6) DESC, state
    )::INT AS state_rank
FROM (SELECT DISTINCT collection_week AS end_date FROM weekly_info)
JOIN {{weekly_rows}} ON collection_week BETWEEN end_date - 29 AND end_date
JOIN hospital USING (hospital_pk)
WHERE adult_beds != 0 AND state IS NOT NULL
GROUP BY end_date, state
