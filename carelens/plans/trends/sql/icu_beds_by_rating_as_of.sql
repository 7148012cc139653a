SELECT
    collection_week,
    rating,
    count(*) AS record_count,
    avg(icu_beds) AS avg_total_icu_beds,
    avg(icu_used) AS avg_used_icu_beds
FROM {{weekly_rows}} AS weekly
ASOF JOIN quality ON weekly.hospital_pk = quality.hospital_pk AND collection_week >= snapshot_date
GROUP BY ALL
HAVING count(rating) > 0
