-- The stored tables are first hidden behind empty ones, and then behind the loaded rows.
WITH weekly_info AS (SELECT '' AS hospital_pk, DATE '2000-01-01' AS collection_week WHERE false),
hospital AS (SELECT '' AS hospital_pk WHERE false),
quality AS (SELECT '' AS hospital_pk, DATE '2000-01-01' AS snapshot_date WHERE false),
new_weeks AS (FROM {{weekly_verdicts}} WHERE outcome = 'inserted'),
new_hospitals AS (FROM {{hospital_verdicts}} WHERE outcome = 'inserted'),
new_ratings AS (FROM {{rating_verdicts}} WHERE outcome = 'inserted')
SELECT * FROM (
    WITH weekly_info AS (FROM new_weeks),
    hospital AS (FROM new_hospitals),
    quality AS (FROM new_ratings)
    SELECT * FROM {{publish_report}}
)
