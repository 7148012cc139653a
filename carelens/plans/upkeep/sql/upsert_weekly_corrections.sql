WITH winners AS (FROM {{usable_lines}} WHERE is_last),
stored_keys AS (SELECT DISTINCT hospital_pk, collection_week, 'replaced' AS action FROM weekly_info)
SELECT hospital_pk, collection_week, COLUMNS('7_day'), coalesce(action, 'inserted') AS merge_action
FROM winners LEFT JOIN stored_keys USING (hospital_pk, collection_week)
UNION ALL
SELECT hospital_pk, collection_week, COLUMNS('7_day'), 'kept'
FROM {{weekly_rows}} ANTI JOIN winners USING (hospital_pk, collection_week)
