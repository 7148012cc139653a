WITH weeks AS {{hospital_weeks}}
SELECT
    hospital_pk,
    weeks.report_week + age AS report_week,
    min(age) = 0 AS reported,
    arg_min(adult_beds, age) AS adult_beds,
    arg_min(pediatric_beds, age) AS pediatric_beds,
    arg_min(icu_beds, age) AS icu_beds
FROM weeks, (VALUES (0), (7), (14), (21), (28)) AS ages (age)
WHERE weeks.report_week + age <= (SELECT max(report_week) FROM weeks)
GROUP BY 1, 2
