WITH windows AS (
    SELECT run_id, weekly.*, state
    FROM report_runs
    JOIN {{weekly_rows}} AS weekly ON collection_week BETWEEN end_date - 29 AND end_date
    LEFT JOIN hospital USING (hospital_pk)
),
sizes AS (
    SELECT run_id, count(*) AS row_count, count(DISTINCT collection_week) AS weeks
    FROM windows
    GROUP BY run_id
),
shares AS (
    SELECT run_id, state, coalesce(sum(covid), 0) / sum(adult_beds) * 100 AS share
    FROM windows
    WHERE adult_beds != 0 AND state IS NOT NULL
    GROUP BY run_id, state
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(share, 6) DESC, state) = 1
),
changes AS (
    SELECT run_id, state, round_even(covid - lag(covid) OVER in_order, 0) AS change
    FROM windows
    WHERE state IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY run_id, state ORDER BY collection_week, hospital_pk, covid NULLS FIRST
    )
),
increases AS (
    SELECT run_id, state, sum(change) AS increase
    FROM changes
    WHERE change IS NOT NULL
    GROUP BY run_id, state
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY increase DESC, state) = 1
)
SELECT
    run_id,
    end_date - 29 AS window_start,
    coalesce(row_count, 0) AS weekly_rows,
    coalesce(weeks, 0) AS week_count,
    row_count IS NOT NULL AS published,
    shares.state AS top_share_state,
    share AS top_share_percent,
    increases.state AS top_increase_state,
    increase AS top_increase
FROM report_runs
LEFT JOIN sizes USING (run_id)
LEFT JOIN shares USING (run_id)
LEFT JOIN increases USING (run_id)
