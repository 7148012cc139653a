WITH pairs AS {{nearby_pairs}},
shares AS (
    SELECT hospital_pk, sum(covid) / sum(adult_beds) * 100 AS share
    FROM {{window_rows}} SEMI JOIN pairs USING (hospital_pk)
    WHERE adult_beds != 0 AND covid <= adult_beds
    GROUP BY hospital_pk
),
overall AS (SELECT count(*) AS n, avg(share) AS mean, stddev_pop(share) AS spread FROM shares),
areas AS (
    SELECT own.hospital_pk, own.share, count(*) AS k, sum(other.share) AS total
    FROM pairs
    JOIN shares AS own USING (hospital_pk)
    JOIN shares AS other ON other.hospital_pk = other_pk
    GROUP BY ALL
)
SELECT
    hospital_pk,
    share AS covid_share,
    k AS hospitals,
    total / k AS area_share,
    (total - mean * k) / nullif(spread * sqrt((n * k - k * k) / nullif(n - 1, 0)), 0) AS z_score,
    coalesce(round(z_score, 6) >= 2.326, false) AS is_hotspot
FROM areas, overall
