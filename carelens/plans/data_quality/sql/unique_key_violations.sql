SELECT *, count(*) AS row_count
FROM (
    SELECT 'weekly_info' AS table_name, hospital_pk, collection_week AS key_date FROM weekly_info
    UNION ALL SELECT 'hospital', hospital_pk, NULL FROM hospital
    UNION ALL SELECT 'quality_feed', hospital_pk, file_date FROM {{quality_lines}}
)
WHERE hospital_pk IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
