WITH RECURSIVE links AS MATERIALIZED (FROM {{nearby_pairs}} WHERE round(km, 6) <= 25),
reached (hospital_pk, hops, hub_pk) USING KEY (hospital_pk) AS (
    SELECT hospital_pk, 0, hospital_pk
    FROM {{window_rows}} SEMI JOIN links USING (hospital_pk)
    GROUP BY hospital_pk
    HAVING round(avg(icu_beds), 6) >= 30
    UNION ALL
    SELECT other_pk, min(hops) + 1, min(hub_pk)
    FROM reached JOIN links USING (hospital_pk)
    WHERE other_pk NOT IN (SELECT hospital_pk FROM recurring.reached)
    GROUP BY other_pk
)
SELECT hospital_pk, hops, hub_pk
FROM (SELECT DISTINCT hospital_pk FROM links) LEFT JOIN reached USING (hospital_pk)
