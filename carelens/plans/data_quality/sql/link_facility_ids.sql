WITH RECURSIVE simplified AS (
    SELECT
        hospital_pk,
        zip_code,
        nullif(trim(regexp_replace(
            translate(
                COLUMNS(['hospital_name', 'address']),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            '[ \t\r\n]+', ' ', 'g'
        ), ' '), '')
    FROM hospital
),
links AS (
    SELECT a.hospital_pk AS near, b.hospital_pk AS far
    FROM simplified AS a JOIN simplified AS b USING (zip_code)
    WHERE a.hospital_name = b.hospital_name OR a.address = b.address
),
reached (hospital_pk, other_pk) AS (
    SELECT hospital_pk, hospital_pk FROM hospital
    UNION
    SELECT hospital_pk, far FROM reached JOIN links ON other_pk = near
)
SELECT hospital_pk, min(other_pk) AS facility_pk, count(*) AS id_count
FROM reached
GROUP BY hospital_pk
