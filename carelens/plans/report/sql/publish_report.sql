WITH cells (section_no, dataset, place, row_key, measure, measure_value) AS (
    SELECT 1, 'weekly_bed_summary', 0, collection_week::VARCHAR, measure, figure
    FROM {{weekly_bed_summary}} UNPIVOT (figure FOR measure IN (COLUMNS('7_day')))
    UNION ALL
    SELECT 2, 'top_states_covid_increase', state_rank, state, 'covid_cases_change', covid_cases_change
    FROM {{top_states_covid_increase}}
    UNION ALL
    SELECT 3, 'weekly_record_counts', 0, collection_week, 'record_count', record_count
    FROM {{weekly_record_counts}}
    UNION ALL
    SELECT 4, 'icu_beds_by_rating', 0, rating::VARCHAR, measure, figure
    FROM {{icu_beds_by_rating}} UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('icu')))
    UNION ALL
    SELECT 5, 'weekly_beds_used', 0, collection_week::VARCHAR, measure, figure
    FROM {{weekly_beds_used}} UNPIVOT (figure FOR measure IN (beds_used, covid_beds_used))
    UNION ALL
    SELECT 6, 'state_covid_share', state_rank, state, measure, figure
    FROM {{state_covid_share}} UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('beds|cases')))
    UNION ALL
    SELECT
        7, 'utilization_by_hospital_type', 0, collection_week || '|' || hospital_type,
        'hospital_utilization', hospital_utilization
    FROM {{utilization_by_hospital_type}}
)
SELECT
    section_no,
    dataset,
    dense_rank() OVER (PARTITION BY dataset ORDER BY place, row_key)::INT AS row_no,
    row_key,
    measure,
    measure_value
FROM cells
