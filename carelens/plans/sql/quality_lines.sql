-- Every information line with typed cells.
WITH text AS (
    SELECT
        line_id,
        file_date,
        snapshot_date,
        CASE
            WHEN NOT list_contains(tokens, COLUMNS(* EXCLUDE (line_id, file_date, snapshot_date, tokens)))
            THEN COLUMNS(* EXCLUDE (line_id, file_date, snapshot_date, tokens))
        END
    FROM quality_feed, {{missing_tokens}}
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(zip_code, ' *[+-]?[0-9]+ *') THEN try_cast(zip_code AS INT) END AS zip,
        CASE
            WHEN hospital_overall_rating = 'Not Available' THEN -1
            WHEN regexp_full_match(hospital_overall_rating, ' *[+-]?[0-9]+ *')
            THEN try_cast(hospital_overall_rating AS INT)
        END AS code
    FROM text
)
SELECT
    line_id,
    file_date,
    snapshot_date,
    facility_id AS hospital_pk,
    facility_name AS hospital_name,
    address,
    city,
    state,
    zip AS zip_code,
    county_name AS county,
    hospital_type,
    emergency_services IS NOT DISTINCT FROM 'Yes' AS emergency_services,
    nullif(code, -1) AS rating,
    if(zip IS NULL, typed.zip_code, NULL) AS bad_zip_text,
    coalesce(code BETWEEN -1 AND 5, false) AS has_valid_rating,
    hospital_overall_rating AS rating_text
FROM typed
