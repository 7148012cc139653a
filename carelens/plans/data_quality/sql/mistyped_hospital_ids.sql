WITH unknown_ids AS (
    SELECT feed_name, hospital_pk AS delivered_pk, count(*) AS line_count, max(file_date) AS last_file
    FROM (
        SELECT 'weekly_feed' AS feed_name, hospital_pk, file_date FROM {{weekly_lines}}
        UNION ALL
        SELECT 'quality_feed', hospital_pk, file_date FROM {{quality_lines}}
    )
    ANTI JOIN hospital USING (hospital_pk)
    GROUP BY ALL
)
SELECT
    unknown_ids.*,
    count(*) AS matches,
    if(count(*) = 1, min(hospital_pk), NULL) AS hospital_pk
FROM unknown_ids
JOIN hospital ON ltrim(trim(delivered_pk, ' '), '0') = ltrim(trim(hospital_pk, ' '), '0')
WHERE trim(delivered_pk, ' 0') != ''
GROUP BY 1, 2, 3, 4
