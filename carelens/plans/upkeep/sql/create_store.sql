WITH counts AS (
    SELECT 'weekly_info' AS table_name, count(*) AS rows_stored, count(COLUMNS(*)) FROM {{weekly_rows}}
    UNION ALL BY NAME
    SELECT 'hospital' AS table_name, count(*) AS rows_stored, count(COLUMNS(*)) FROM hospital
    UNION ALL BY NAME
    SELECT 'quality' AS table_name, count(*) AS rows_stored, count(COLUMNS(*)) FROM quality
    UNION ALL BY NAME
    SELECT 'geo' AS table_name, count(*) AS rows_stored, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(fips_code), NULL, fips_code) AS fips_code) FROM geo)
),
per_column AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_stored))
    INTO NAME column_name VALUE values_stored
)
SELECT
    table_name,
    column_name,
    ordinal_position::INT AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type,
    0::BIGINT AS rows_when_created,
    rows_stored,
    values_stored,
    true AS second_setup_failed
FROM per_column JOIN information_schema.columns USING (table_name, column_name)
