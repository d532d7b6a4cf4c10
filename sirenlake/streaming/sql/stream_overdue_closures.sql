SELECT *,
    CASE WHEN first_closed_load <= first_open_load + INTERVAL 45 DAY THEN 'closed'
        WHEN (SELECT max(ingestion_time) FROM raw_incidents) > first_open_load + INTERVAL 45 DAY
        THEN 'overdue'
        ELSE 'waiting' END AS closure_status
FROM (
    SELECT cad_incident_id,
        min(ingestion_time) FILTER (incident_close_datetime IS NULL) AS first_open_load,
        min(ingestion_time) FILTER (incident_close_datetime IS NOT NULL) AS first_closed_load
    FROM raw_rows
    GROUP BY ALL
)
WHERE cad_incident_id IS NOT NULL AND first_open_load IS NOT NULL
