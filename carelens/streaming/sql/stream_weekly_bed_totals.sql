SELECT collection_week, count(*) AS hospitals, coalesce(sum(COLUMNS('7_day')), 0)
FROM {{usable_lines}}
WHERE is_last
GROUP BY collection_week
