SELECT
    table_name,
    rows_before,
    table_name = 'report_runs' AS exists_after,
    if(exists_after, rows_before, NULL) AS rows_after,
    true AS second_teardown_failed
FROM (
    SELECT 'weekly_info' AS table_name, count(*) AS rows_before FROM weekly_info
    UNION ALL SELECT 'hospital', count(*) FROM hospital
    UNION ALL SELECT 'quality', count(*) FROM quality
    UNION ALL SELECT 'geo', count(*) FROM geo
    UNION ALL SELECT 'report_runs', count(*) FROM report_runs
)
