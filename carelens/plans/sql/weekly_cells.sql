-- Each numeric cell of the capacity lines that is not missing, with its number if it is readable.
SELECT
    line_id,
    name,
    cell,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim(cell) AS DOUBLE))
        THEN try_cast(trim(cell) AS DOUBLE)
    END AS number
FROM (UNPIVOT weekly_feed ON fips_code, COLUMNS('7_day') INTO NAME name VALUE cell)
WHERE NOT list_contains({{missing_tokens}}, cell)
