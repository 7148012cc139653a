WITH snapshots AS (
    SELECT *, (hospital_name, address, state, hospital_type, emergency_services) AS details
    FROM {{quality_lines}}
    WHERE hospital_pk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, snapshot_date ORDER BY file_date, line_id) = 1
),
starts AS (
    FROM snapshots
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY hospital_pk ORDER BY snapshot_date)
)
SELECT
    hospital_pk,
    row_number() OVER history::INT AS version_no,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER history AS valid_to,
    hospital_name, address, state, hospital_type, emergency_services
FROM starts
WINDOW history AS (PARTITION BY hospital_pk ORDER BY snapshot_date)
