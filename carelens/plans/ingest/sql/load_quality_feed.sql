SELECT
    file_date,
    table_name,
    count(*) AS candidates,
    count(*) FILTER (outcome = 'duplicate') AS duplicates_dropped,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'rejected') AS rejected
FROM ({{hospital_verdicts}} UNION ALL {{rating_verdicts}})
GROUP BY ALL
