SELECT *, count(*) OVER (PARTITION BY hospital_pk, collection_week) AS key_versions
FROM (
    SELECT hospital_pk, collection_week, COLUMNS('7_day'), count(*) AS copies
    FROM {{weekly_rows}}
    GROUP BY ALL
)
