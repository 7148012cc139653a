WITH weeks AS {{hospital_weeks}}
SELECT
    state,
    ((later.report_week - this.report_week) // 7)::INT AS lag_weeks,
    count(*) AS pairs,
    CASE
        WHEN count(DISTINCT round(this.covid, 6)) > 1 AND count(DISTINCT round(later.covid_icu, 6)) > 1
        THEN corr(this.covid, later.covid_icu)
    END AS correlation
FROM weeks AS this
JOIN hospital USING (hospital_pk)
JOIN weeks AS later USING (hospital_pk)
WHERE later.report_week - this.report_week BETWEEN 0 AND 28
    AND this.covid IS NOT NULL AND later.covid_icu IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2
