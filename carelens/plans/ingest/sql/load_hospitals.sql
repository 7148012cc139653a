SELECT *, false AS is_new FROM hospital
UNION ALL
SELECT
    hospital_pk, hospital_name, address, city, state, zip_code, county, hospital_type,
    emergency_services, true
FROM {{hospital_verdicts}}
WHERE outcome = 'inserted'
