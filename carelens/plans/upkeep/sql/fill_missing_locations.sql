WITH delivered AS (
    SELECT
        hospital_pk,
        last(fips_code ORDER BY file_date, line_id) FILTER (fips_code IS NOT NULL) AS new_fips,
        last(hospital_geocode ORDER BY file_date, line_id) FILTER (hospital_geocode IS NOT NULL)
            AS new_geocode
    FROM {{weekly_lines}}
    GROUP BY hospital_pk
),
stored AS (
    SELECT hospital_pk, if(isnan(fips_code), NULL, fips_code) AS fips, hospital_geocode AS geocode FROM geo
)
SELECT
    hospital_pk,
    coalesce(fips, new_fips) AS fips_code,
    coalesce(geocode, new_geocode) AS hospital_geocode,
    fips IS NULL AND new_fips IS NOT NULL AS fips_filled,
    geocode IS NULL AND new_geocode IS NOT NULL AS geocode_filled
FROM stored LEFT JOIN delivered USING (hospital_pk)
