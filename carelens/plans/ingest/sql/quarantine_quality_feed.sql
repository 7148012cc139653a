SELECT
    table_name,
    line_id,
    file_date,
    hospital_pk,
    CASE
        WHEN hospital_pk IS NULL THEN 'facility_id'
        WHEN table_name = 'hospital' THEN 'zip_code'
        ELSE 'hospital_overall_rating'
    END AS bad_column,
    CASE bad_column
        WHEN 'zip_code' THEN bad_zip_text
        WHEN 'hospital_overall_rating' THEN rating_text
    END AS bad_value
FROM ({{hospital_verdicts}} UNION ALL {{rating_verdicts}})
WHERE outcome = 'rejected'
