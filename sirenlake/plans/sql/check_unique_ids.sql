SELECT trim(cad_incident_id, ' ' || chr(160)) AS cad_incident_id,
    count(*) AS n_records,
    count(DISTINCT [*COLUMNS(* EXCLUDE (cad_incident_id, run_id, ingestion_time))]) AS n_versions,
    count(DISTINCT run_id) AS n_runs
FROM raw_incidents
WHERE cad_incident_id IS NOT NULL
GROUP BY 1
HAVING n_records > 1
