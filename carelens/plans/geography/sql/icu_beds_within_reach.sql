WITH beds AS (SELECT hospital_pk AS other_pk, avg(icu_beds) AS mean FROM {{window_rows}} GROUP BY 1)
SELECT
    hospital_pk,
    coalesce(sum(mean) FILTER (other_pk = hospital_pk), 0) AS own_icu_beds,
    count(*) FILTER (other_pk != hospital_pk) AS neighbours,
    coalesce(sum(mean) FILTER (other_pk != hospital_pk), 0) AS neighbour_icu_beds
FROM {{nearby_pairs}} LEFT JOIN beds USING (other_pk)
WHERE round(km, 6) <= 25
GROUP BY hospital_pk
