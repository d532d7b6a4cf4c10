SELECT cad_incident_id, (row_number() OVER loads)::INTEGER AS version_no,
    valid_from, lead(valid_from) OVER loads AS valid_to,
    incident_close_datetime, borough, final_call_type, incident_response_seconds_qy
FROM version_changes
WINDOW loads AS (PARTITION BY cad_incident_id ORDER BY valid_from)
