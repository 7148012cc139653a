SELECT
    id AS hospital_pk,
    (SELECT count(*) FROM weekly_info WHERE hospital_pk = id) AS weekly_rows,
    (SELECT count(*) FROM quality WHERE hospital_pk = id) AS quality_rows,
    (SELECT count(*) FROM geo WHERE hospital_pk = id) AS geo_rows,
    (SELECT min(collection_week) FROM weekly_info WHERE hospital_pk = id) AS first_week,
    (SELECT max(collection_week) FROM weekly_info WHERE hospital_pk = id) AS last_week
FROM (
    SELECT hospital_pk AS id FROM weekly_info
    UNION SELECT hospital_pk FROM quality
    UNION SELECT hospital_pk FROM geo
    EXCEPT SELECT hospital_pk FROM hospital
)
