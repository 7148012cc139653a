-- The file, key and outcome of every candidate for any of the four tables.
SELECT table_name, file_date, hospital_pk, collection_week AS stored_date, outcome FROM {{weekly_verdicts}}
UNION ALL SELECT table_name, file_date, hospital_pk, NULL, outcome FROM {{geo_verdicts}}
UNION ALL SELECT table_name, file_date, hospital_pk, NULL, outcome FROM {{hospital_verdicts}}
UNION ALL SELECT table_name, file_date, hospital_pk, snapshot_date, outcome FROM {{rating_verdicts}}
