SELECT
    'icu_beds_by_rating' AS chart,
    rating::VARCHAR AS x_value,
    unnest(['Average total ICU beds weekly', 'Average used ICU beds weekly']) AS bed_type,
    unnest([avg_total_icu_beds, avg_used_icu_beds]) AS beds
FROM {{icu_beds_by_rating}}
UNION ALL
SELECT
    'weekly_beds_used',
    collection_week::VARCHAR,
    unnest(['Average hospital beds for 7 days', 'Average hospital covid beds for 7 days']),
    unnest([beds_used, covid_beds_used])
FROM {{weekly_beds_used}}
