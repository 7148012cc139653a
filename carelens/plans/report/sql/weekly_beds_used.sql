SELECT
    collection_week,
    coalesce(sum(coverage), 0) AS beds_used,
    coalesce(sum(covid), 0) AS covid_beds_used
FROM {{window_rows}}
GROUP BY collection_week
