WITH files AS (
    SELECT
        file_date,
        count(*) AS lines,
        lag(file_date) OVER (ORDER BY file_date) AS previous_file_date
    FROM weekly_feed
    GROUP BY file_date
),
shares AS (
    SELECT
        file_date,
        name AS metric,
        CASE
            WHEN cell IS NULL THEN 'missing'
            WHEN number IS NULL THEN 'unreadable'
            WHEN number < 0 THEN 'withheld'
            ELSE length(bin(floor(least(number, 4096))::INT + 1))::VARCHAR
        END AS class,
        count(*) / max(lines) AS share
    FROM (FROM weekly_feed, {{metric_names}})
    LEFT JOIN {{weekly_cells}} USING (line_id, name)
    JOIN files USING (file_date)
    GROUP BY ALL
),
pairs AS (
    SELECT
        files.file_date,
        previous_file_date,
        metric,
        greatest(max(share) FILTER (shares.file_date = files.file_date), 1e-4) AS later,
        greatest(max(share) FILTER (shares.file_date = previous_file_date), 1e-4) AS earlier
    FROM files JOIN shares ON shares.file_date BETWEEN previous_file_date AND files.file_date
    GROUP BY 1, 2, 3, class
)
SELECT
    file_date,
    previous_file_date,
    metric,
    sum((later - earlier) * ln(later / earlier)) AS drift,
    round(drift, 6) >= 0.25 AS is_major
FROM pairs
GROUP BY 1, 2, 3
