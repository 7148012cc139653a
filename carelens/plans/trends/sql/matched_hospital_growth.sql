WITH weeks AS (FROM {{hospital_weeks}} WHERE covid IS NOT NULL)
SELECT
    state,
    this.report_week,
    count(*) AS matched_hospitals,
    sum(this.covid) AS covid_beds,
    sum(prior.covid) AS previous_covid_beds,
    covid_beds / nullif(previous_covid_beds, 0) AS growth_factor,
    count(*) FILTER (round(this.covid, 6) > round(prior.covid, 6)) AS rising_hospitals
FROM weeks AS this
JOIN hospital USING (hospital_pk)
JOIN weeks AS prior ON prior.hospital_pk = this.hospital_pk AND prior.report_week = this.report_week - 7
WHERE state IS NOT NULL
GROUP BY state, this.report_week
