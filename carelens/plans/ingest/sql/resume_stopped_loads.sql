SELECT table_name, stored_date, count(*) AS row_count, count(DISTINCT hospital_pk) AS hospitals
FROM {{loaded_keys}}
GROUP BY ALL
