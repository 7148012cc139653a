SELECT
    fips_code,
    report_week,
    count(*) AS hospitals,
    sum(weeks.icu_beds) AS icu_beds,
    sum(icu_used) AS icu_beds_used,
    sum(icu_used) / sum(weeks.icu_beds) * 100 AS icu_occupancy,
    count(*) FILTER (round(occupancy, 6) >= 90) AS strained_hospitals
FROM {{hospital_weeks}} AS weeks JOIN geo USING (hospital_pk)
WHERE occupancy IS NOT NULL AND NOT isnan(fips_code)
GROUP BY fips_code, report_week
