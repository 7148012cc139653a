SELECT hospital_pk, snapshot_date, rating, false AS is_new FROM quality
UNION ALL
SELECT hospital_pk, snapshot_date, rating, true FROM {{rating_verdicts}} WHERE outcome = 'inserted'
