SELECT * EXCLUDE (scope, run_id, ingestion_time), count(*) AS copies,
    min(ingestion_time) AS first_loaded, max(ingestion_time) AS last_loaded
FROM loaded
WHERE scope = 'both'
GROUP BY ALL
