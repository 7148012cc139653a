WITH first_edition AS {{publish_report}},
corrected_weeks AS (SELECT * EXCLUDE (merge_action) FROM {{upsert_weekly_corrections}}),
corrected_hospitals AS {{upsert_hospital_details}},
corrected_ratings AS (
    SELECT hospital_pk, snapshot_date, rating
    FROM (FROM {{quality_lines}} WHERE has_valid_rating UNION ALL BY NAME FROM quality)
    QUALIFY row_number() OVER (
        PARTITION BY hospital_pk, snapshot_date ORDER BY file_date DESC NULLS LAST, line_id DESC
    ) = 1
),
repeats AS (FROM weekly_info QUALIFY count(*) OVER (PARTITION BY hospital_pk, collection_week) > 1),
uncollapsed_weeks AS (
    FROM repeats
    UNION ALL BY NAME
    FROM corrected_weeks ANTI JOIN repeats USING (hospital_pk, collection_week)
),
later_editions AS (
    WITH hospital AS (FROM corrected_hospitals), quality AS (FROM corrected_ratings)
    FROM (WITH weekly_info AS (FROM corrected_weeks) SELECT *, true AS collapsed FROM {{publish_report}})
    UNION ALL
    FROM (WITH weekly_info AS (FROM uncollapsed_weeks) SELECT *, false FROM {{publish_report}})
),
side_by_side AS (
    SELECT
        dataset,
        row_key,
        measure,
        max(measure_value) FILTER (collapsed IS NULL) AS old_value,
        max(measure_value) FILTER (collapsed) AS new_value,
        max(measure_value) FILTER (NOT collapsed) AS uncollapsed_value,
        1e-9 * greatest(abs(old_value), 1) AS tolerance
    FROM (FROM first_edition UNION ALL BY NAME FROM later_editions)
    GROUP BY dataset, row_key, measure
)
SELECT
    * EXCLUDE (uncollapsed_value, tolerance),
    coalesce(abs(old_value - uncollapsed_value) <= tolerance, coalesce(old_value, uncollapsed_value) IS NULL)
        AS only_from_repeats
FROM side_by_side
WHERE (old_value IS NULL) != (new_value IS NULL) OR abs(old_value - new_value) > tolerance
