SELECT * FROM (
    SELECT
        hospital_pk,
        collection_week,
        unnest([
            'icu_over_capacity', 'pediatric_over_capacity', 'covid_icu_over_used', 'coverage_over_week'
        ]) AS rule_name,
        unnest([icu_used, pediatric_used, covid_icu, coverage]) AS found_value,
        unnest([icu_beds, pediatric_beds, icu_used, 7]) AS limit_value
    FROM {{weekly_rows}}
)
WHERE found_value > limit_value
