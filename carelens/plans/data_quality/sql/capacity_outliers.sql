WITH centred AS (
    SELECT *, median(adult_beds) OVER (PARTITION BY hospital_pk) AS median_beds
    FROM {{weekly_rows}}
    WHERE adult_beds IS NOT NULL
),
distances AS (SELECT *, abs(adult_beds - median_beds) AS distance FROM centred)
SELECT hospital_pk, collection_week, adult_beds, median_beds
FROM distances
QUALIFY round(distance, 6) > round(5 * median(distance) OVER (PARTITION BY hospital_pk), 6)
    AND round(distance, 6) > round(median_beds / 2, 6)
