SELECT
    collection_week,
    metric,
    count(*) FILTER (isnan(figure) OR figure < 0) AS values_cleared,
    count(*) AS row_count,
    count(*) FILTER (figure IS NULL OR isnan(figure) OR figure < 0) AS null_count,
    coalesce(sum(figure) FILTER (NOT isnan(figure) AND figure >= 0), 0) AS metric_total
FROM weekly_info UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS('7_day')))
GROUP BY ALL
