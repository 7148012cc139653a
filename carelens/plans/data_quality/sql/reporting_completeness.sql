WITH reports AS (
    SELECT
        hospital_pk,
        collection_week + ((8 - dayofweek(collection_week)) % 7 - 3)::INT AS report_week,
        bool_or(list_count([*COLUMNS('7_day')]) = 8) AS is_complete
    FROM {{weekly_rows}}
    GROUP BY 1, 2
)
SELECT
    state,
    report_week,
    count(*) AS listed,
    count(is_complete) AS reporting,
    count(*) FILTER (is_complete) AS complete,
    reporting / listed * 100 AS percent_reporting
FROM (FROM hospital, (SELECT DISTINCT report_week FROM reports))
LEFT JOIN reports USING (hospital_pk, report_week)
WHERE state IS NOT NULL
GROUP BY state, report_week
