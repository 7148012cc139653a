WITH pairs AS {{nearby_pairs}},
weeks AS (
    SELECT hospital_pk, report_week, round(occupancy, 6) >= 90 AS strained, icu_beds - icu_used AS free
    FROM {{hospital_weeks}} SEMI JOIN pairs USING (hospital_pk)
),
offers AS (
    SELECT pairs.*, report_week, free
    FROM pairs JOIN weeks ON weeks.hospital_pk = other_pk
    WHERE NOT strained AND round(free, 6) >= 1
)
SELECT hospital_pk, report_week, other_pk AS target_pk, km AS distance_km, offers.free AS free_icu_beds
FROM weeks LEFT JOIN offers USING (hospital_pk, report_week)
WHERE strained
QUALIFY row_number() OVER (PARTITION BY hospital_pk, report_week ORDER BY round(km, 6), other_pk) = 1
