-- A load of all files, held against a load without each feed's middle file.
WITH middle AS (
    SELECT unnest(['weekly_info', 'geo']) AS table_name, quantile_disc(DISTINCT file_date, 0.5) AS file_date
    FROM weekly_feed
    UNION ALL
    SELECT unnest(['hospital', 'quality']), quantile_disc(DISTINCT file_date, 0.5) FROM quality_feed
),
removed AS (
    SELECT table_name, hospital_pk, stored_date AS key_date, count(*) AS rows_removed
    FROM {{all_verdicts}} SEMI JOIN middle USING (table_name, file_date)
    WHERE outcome = 'inserted'
    GROUP BY ALL
),
other_weekly AS (FROM weekly_feed ANTI JOIN (FROM middle WHERE table_name = 'geo') USING (file_date)),
other_quality AS (FROM quality_feed ANTI JOIN (FROM middle WHERE table_name = 'quality') USING (file_date)),
afterwards AS (
    WITH weekly_feed AS (FROM other_weekly), quality_feed AS (FROM other_quality)
    FROM {{all_verdicts}} WHERE outcome = 'inserted'
)
SELECT removed.*, count(afterwards.file_date) AS rows_now, min(afterwards.file_date) AS supplied_by
FROM removed LEFT JOIN afterwards
    ON afterwards.table_name = removed.table_name AND afterwards.hospital_pk = removed.hospital_pk
    AND afterwards.stored_date IS NOT DISTINCT FROM key_date
GROUP BY ALL
