WITH weeks AS {{hospital_weeks}},
expected AS (
    SELECT
        hospital_pk,
        max(report_week) AS last_report,
        unnest(generate_series(
            min(report_week), (SELECT max(report_week) FROM weeks), INTERVAL 7 DAY
        ))::DATE AS friday
    FROM weeks
    GROUP BY hospital_pk
),
missed AS (
    SELECT *, friday - 7 * row_number() OVER (PARTITION BY hospital_pk ORDER BY friday)::INT AS gap
    FROM expected ANTI JOIN weeks ON expected.hospital_pk = weeks.hospital_pk AND friday = report_week
)
SELECT
    hospital_pk,
    min(friday) AS gap_start,
    max(friday) AS gap_end,
    count(*)::INT AS missed_weeks,
    bool_and(friday > last_report) AS still_open
FROM missed
GROUP BY hospital_pk, gap
