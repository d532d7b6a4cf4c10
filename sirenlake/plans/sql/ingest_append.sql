SELECT run_id, count(*) AS row_count, count(cad_incident_id) AS rows_with_id,
    count(DISTINCT cad_incident_id) AS distinct_ids, max(ingestion_time) AS loaded_at
FROM loaded
WHERE scope = 'both'
GROUP BY ALL
