SELECT
    collection_week,
    count(*) AS row_count,
    count(*) FILTER (is_new) AS inserted,
    count(DISTINCT hospital_pk) AS hospitals,
    coalesce(sum(covid), 0) AS covid_beds
FROM (
    SELECT hospital_pk, collection_week, covid, false AS is_new FROM {{weekly_rows}}
    UNION ALL
    SELECT hospital_pk, collection_week, covid, true FROM {{weekly_verdicts}} WHERE outcome = 'inserted'
)
GROUP BY collection_week
