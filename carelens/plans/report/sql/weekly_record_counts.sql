SELECT collection_week::VARCHAR AS collection_week, count(*) AS record_count
FROM {{window_rows}}
GROUP BY 1
