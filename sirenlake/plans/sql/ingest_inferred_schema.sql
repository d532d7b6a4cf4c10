WITH kept AS (
    SELECT request_id, record_no, object, object ->> 'cad_incident_id' AS cad_incident_id,
        object ->> 'incident_datetime' AS incident_datetime
    FROM document_objects
    SEMI JOIN (FROM walked_pages WHERE kept AND run = 1) USING (pull_id, page_offset, attempt)
    WHERE http_status = 200
),
declared AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (run_id, ingestion_time) FROM raw_incidents)
),
extras AS (
    SELECT request_id, record_no, field_name, object ->> field_name AS field_value
    FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM kept)
    WHERE field_name NOT IN (FROM declared) AND field_value IS NOT NULL
)
SELECT cad_incident_id, incident_datetime, field_name, field_value
FROM kept
LEFT JOIN extras USING (request_id, record_no)
WHERE try_cast(incident_datetime AS TIMESTAMP)
    BETWEEN '2025-05-01 00:00:00' AND '2025-12-31 23:59:59.999'
