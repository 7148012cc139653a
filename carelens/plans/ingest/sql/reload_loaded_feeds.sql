WITH stored AS {{loaded_keys}},
second_pass AS (
    SELECT
        table_name,
        EXISTS (
            FROM stored
            WHERE stored.table_name = line.table_name AND stored.hospital_pk = line.hospital_pk
                AND stored.stored_date IS NOT DISTINCT FROM line.stored_date
        ) OR (line.outcome = 'duplicate' AND table_name IN ('hospital', 'quality')) AS is_duplicate
    FROM {{all_verdicts}} AS line
)
SELECT
    table_name,
    count(is_duplicate) AS candidates,
    count(*) FILTER (is_duplicate) AS duplicates_dropped,
    0::BIGINT AS inserted,
    count(*) FILTER (NOT is_duplicate) AS rejected,
    (SELECT count(*) FROM stored WHERE stored.table_name = names.table_name) AS rows_stored
FROM (VALUES ('weekly_info'), ('geo'), ('hospital'), ('quality')) AS names (table_name)
LEFT JOIN second_pass USING (table_name)
GROUP BY names.table_name
