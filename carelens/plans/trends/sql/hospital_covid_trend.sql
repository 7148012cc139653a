SELECT
    hospital_pk,
    report_week,
    covid AS covid_beds,
    max(covid) OVER (
        in_order RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    ) AS previous_covid_beds,
    covid / nullif(previous_covid_beds, 0) AS growth_factor,
    avg(covid) OVER (in_order RANGE INTERVAL 29 DAY PRECEDING) AS trailing_mean
FROM {{hospital_weeks}}
WINDOW in_order AS (PARTITION BY hospital_pk ORDER BY report_week)
