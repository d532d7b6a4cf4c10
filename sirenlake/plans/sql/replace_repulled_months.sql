SELECT cad_incident_id, if(scope = 'raw', 'stored', scope) AS origin, incident_month,
    incident_close_datetime, borough, final_call_type
FROM incident_scopes
WHERE scope = if(incident_month BETWEEN '2025-11-01' AND '2026-01-01', 'repulled', 'raw')
