WITH newest AS (
    SELECT
        hospital_pk, hospital_name, address, city, state, zip_code, county, hospital_type,
        emergency_services
    FROM {{quality_lines}}
    WHERE hospital_pk IS NOT NULL AND bad_zip_text IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY hospital_pk ORDER BY snapshot_date DESC, file_date DESC, line_id DESC
    ) = 1
),
changed AS (FROM newest EXCEPT FROM hospital)
SELECT
    *,
    if(hospital_pk IN (SELECT hospital_pk FROM hospital), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM hospital ANTI JOIN changed USING (hospital_pk)
