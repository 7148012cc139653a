SELECT
    file_date,
    name AS metric,
    count(*) AS line_count,
    count(*) - count(cell) AS missing_count,
    count(cell) - count(number) AS unreadable_count,
    count(*) FILTER (number < 0) AS negative_count,
    count(*) FILTER (number >= 0) AS valid_count,
    min(number) FILTER (number >= 0) AS min_value,
    max(number) FILTER (number >= 0) AS max_value,
    avg(number) FILTER (number >= 0) AS mean_value
FROM (SELECT file_date, line_id, name FROM weekly_feed, {{metric_names}})
LEFT JOIN {{weekly_cells}} USING (line_id, name)
GROUP BY ALL
