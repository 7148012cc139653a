WITH accepted AS (
    SELECT *, icu_used / icu_beds * 100 AS icu_occupancy
    FROM {{usable_lines}}
    WHERE icu_beds > 0 AND icu_used IS NOT NULL AND collection_week <= file_date
    QUALIFY coalesce(collection_week > max(collection_week) OVER (
        PARTITION BY hospital_pk ORDER BY file_date, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
decisive AS (
    SELECT *, if(round(icu_occupancy, 6) >= 90, 'raised', 'cleared') AS alert
    FROM accepted
    WHERE round(icu_occupancy, 6) >= 90 OR round(icu_occupancy, 6) < 80
)
SELECT line_id, hospital_pk, collection_week, alert, icu_occupancy
FROM decisive
QUALIFY alert != lag(alert, 1, 'cleared') OVER (PARTITION BY hospital_pk ORDER BY collection_week)
