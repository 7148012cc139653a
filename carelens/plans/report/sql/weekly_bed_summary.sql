SELECT collection_week, coalesce(sum(COLUMNS('7_day')), 0)
FROM {{window_rows}}
GROUP BY collection_week
ORDER BY collection_week DESC
LIMIT 5
