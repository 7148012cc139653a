-- For the second load, the stored tables are hidden behind empty ones.
WITH first_load AS {{loaded_keys}},
second_load AS (
    WITH weekly_info AS (SELECT '' AS hospital_pk, DATE '2000-01-01' AS collection_week WHERE false),
    quality AS (SELECT '' AS hospital_pk, DATE '2000-01-01' AS snapshot_date WHERE false),
    hospital AS (FROM quality),
    geo AS (FROM quality)
    FROM {{loaded_keys}}
)
SELECT
    name AS table_name,
    (SELECT count(*) FROM first_load WHERE first_load.table_name = name) AS rows_before,
    0::BIGINT AS bytes_left,
    0::BIGINT AS rows_when_created,
    (SELECT count(*) FROM second_load WHERE second_load.table_name = name) AS rows_reloaded
FROM (VALUES ('weekly_info'), ('geo'), ('hospital'), ('quality')) AS names (name)
