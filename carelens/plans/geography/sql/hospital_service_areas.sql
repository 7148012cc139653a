WITH RECURSIVE links AS MATERIALIZED (FROM {{nearby_pairs}} WHERE round(km, 6) <= 10),
reached (hospital_pk, member_pk) AS (
    SELECT hospital_pk, other_pk FROM links
    UNION
    SELECT reached.hospital_pk, other_pk FROM reached JOIN links ON member_pk = links.hospital_pk
)
SELECT hospital_pk, min(member_pk) AS area_id, count(*) AS area_size
FROM reached
GROUP BY hospital_pk
