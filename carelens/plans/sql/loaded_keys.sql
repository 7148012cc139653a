-- The key of every row of the four tables once both feeds are loaded.
SELECT table_name, hospital_pk, stored_date FROM {{all_verdicts}} WHERE outcome = 'inserted'
UNION ALL SELECT 'weekly_info', hospital_pk, collection_week FROM weekly_info
UNION ALL SELECT 'geo', hospital_pk, NULL FROM geo
UNION ALL SELECT 'hospital', hospital_pk, NULL FROM hospital
UNION ALL SELECT 'quality', hospital_pk, snapshot_date FROM quality
