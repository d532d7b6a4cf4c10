FROM raw_incidents WHERE cad_incident_id IS NULL
