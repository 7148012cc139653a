-- A repaired line loads if its key belongs to its own file, or to no file or stored row yet.
WITH first_load AS {{weekly_verdicts}},
repaired AS (
    SELECT
        line_id,
        file_date,
        hospital_pk,
        fips_code,
        geocoded_hospital_address,
        CASE
            WHEN regexp_full_match(trim(collection_week, ' '), '\d{5}')
            THEN (DATE '1899-12-30' + try_cast(collection_week AS INT))::VARCHAR
            ELSE regexp_replace(trim(collection_week, ' '), '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1')
        END AS collection_week,
        regexp_replace(
            regexp_replace(COLUMNS('7_day'), '(\d) beds?$', '\1'), '^(-?\d+),(\d\d?)$', '\1.\2'
        )
    FROM weekly_feed
    WHERE line_id IN (SELECT line_id FROM first_load WHERE outcome = 'rejected')
),
usable AS (WITH weekly_feed AS (FROM repaired) FROM {{usable_lines}}),
claims AS (
    SELECT hospital_pk, collection_week, 0 AS precedence, NULL::DATE AS file_date FROM weekly_info
    UNION ALL SELECT hospital_pk, collection_week, 0, file_date FROM first_load WHERE outcome = 'inserted'
    UNION ALL SELECT hospital_pk, collection_week, 1, file_date FROM usable
),
owners AS (
    FROM claims
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, collection_week ORDER BY precedence, file_date) = 1
)
SELECT hospital_pk, collection_week, COLUMNS('7_day')
FROM usable SEMI JOIN owners USING (hospital_pk, collection_week, file_date)
