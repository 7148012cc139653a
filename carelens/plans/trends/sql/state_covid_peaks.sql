WITH totals AS (
    SELECT state, report_week, sum(covid) AS total, count(*) AS hospitals
    FROM {{hospital_weeks}} JOIN hospital USING (hospital_pk)
    WHERE covid IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
),
peaks AS (
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY round(total, 6) DESC, report_week) = 1
)
SELECT
    state,
    report_week AS peak_week,
    total AS peak_covid_beds,
    hospitals AS peak_hospitals,
    (
        SELECT min(later.report_week)
        FROM totals AS later
        WHERE later.state = peaks.state AND later.report_week > peaks.report_week
            AND round(later.total, 6) <= round(peaks.total / 2, 6)
    ) AS halved_week
FROM peaks
