-- Every two located hospitals up to 50 km apart, each with itself as well, by the haversine formula.
WITH points AS (
    SELECT
        hospital_pk,
        regexp_extract(hospital_geocode, '\((\S+) ', 1)::DOUBLE AS lon,
        regexp_extract(hospital_geocode, ' ([^ (]+)\)', 1)::DOUBLE AS lat
    FROM geo
    WHERE regexp_full_match(hospital_geocode, 'POINT \(-?\d+(\.\d+)? -?\d+(\.\d+)?\)')
),
places AS MATERIALIZED (
    FROM points WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0)
)
SELECT
    a.hospital_pk,
    b.hospital_pk AS other_pk,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2
    ))) AS km
FROM places AS a JOIN places AS b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
WHERE round(km, 6) <= 50
