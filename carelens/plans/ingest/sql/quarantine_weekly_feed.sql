SELECT
    table_name,
    line_id,
    file_date,
    hospital_pk,
    CASE
        WHEN hospital_pk IS NULL THEN 'hospital_pk'
        WHEN table_name = 'geo' THEN 'fips_code'
        WHEN collection_week IS NULL THEN 'collection_week'
        ELSE bad_metric
    END AS bad_column,
    CASE bad_column
        WHEN 'hospital_pk' THEN NULL
        WHEN 'fips_code' THEN bad_fips_text
        WHEN 'collection_week' THEN week_text
        ELSE bad_metric_text
    END AS bad_value
FROM ({{weekly_verdicts}} UNION ALL {{geo_verdicts}})
WHERE outcome = 'rejected'
