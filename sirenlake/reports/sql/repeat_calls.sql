SELECT cad_incident_id, lag(cad_incident_id) OVER calls AS previous_id, zipcode, initial_call_type,
    epoch(incident_datetime - lag(incident_datetime) OVER calls) AS gap_seconds
FROM staged
WHERE COLUMNS(['cad_incident_id', 'incident_datetime', 'zipcode', 'initial_call_type']) IS NOT NULL
WINDOW calls AS (
    PARTITION BY zipcode, initial_call_type ORDER BY incident_datetime, cad_incident_id
)
QUALIFY gap_seconds <= 600
