WITH delivered AS (
    SELECT hospital_pk, collection_week, line_id, metric, feed_value
    FROM {{usable_lines}} UNPIVOT INCLUDE NULLS (feed_value FOR metric IN (COLUMNS('7_day')))
    WHERE is_last
),
stored AS (FROM {{weekly_rows}} UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS('7_day'))))
SELECT
    hospital_pk,
    collection_week,
    metric,
    line_id,
    feed_value,
    count(*) AS stored_rows,
    min(figure) AS stored_min,
    max(figure) AS stored_max
FROM delivered JOIN stored USING (hospital_pk, collection_week, metric)
GROUP BY ALL
HAVING bool_and(figure IS DISTINCT FROM feed_value)
