SELECT * EXCLUDE (run_id, ingestion_time)
FROM raw_incidents
WHERE try_cast(incident_datetime AS TIMESTAMP)
    BETWEEN '2025-05-01 00:00:00' AND '2025-12-31 23:59:59.999'
