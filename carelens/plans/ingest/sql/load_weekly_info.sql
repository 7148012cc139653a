SELECT hospital_pk, collection_week, COLUMNS('7_day')
FROM {{weekly_verdicts}}
WHERE outcome = 'inserted'
