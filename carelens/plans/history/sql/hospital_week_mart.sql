SELECT
    weeks.hospital_pk,
    report_week,
    COLUMNS('7_day'),
    source_rows,
    hospital_name,
    state,
    hospital_type,
    if(isnan(fips_code), NULL, fips_code) AS fips_code,
    hospital_geocode,
    rating,
    snapshot_date AS rating_date
FROM {{hospital_weeks}} AS weeks
LEFT JOIN hospital USING (hospital_pk)
LEFT JOIN geo USING (hospital_pk)
ASOF LEFT JOIN quality ON weeks.hospital_pk = quality.hospital_pk AND report_week >= snapshot_date
