WITH lines AS {{usable_lines}},
taken AS (
    SELECT files.*, covid
    FROM (SELECT DISTINCT collection_week, file_date FROM lines) AS files
    JOIN lines ON lines.collection_week = files.collection_week AND lines.file_date <= files.file_date
    QUALIFY row_number() OVER (
        PARTITION BY files.collection_week, files.file_date, hospital_pk
        ORDER BY lines.file_date DESC, line_id DESC
    ) = 1
)
SELECT collection_week, file_date, count(*) AS hospitals, coalesce(sum(covid), 0) AS covid_beds
FROM taken
GROUP BY ALL
