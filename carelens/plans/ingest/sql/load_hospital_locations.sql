SELECT hospital_pk, fips_code, hospital_geocode, true AS is_new
FROM {{geo_verdicts}}
WHERE outcome = 'inserted'
UNION ALL
SELECT hospital_pk, if(isnan(fips_code), NULL, fips_code), hospital_geocode, false FROM geo
