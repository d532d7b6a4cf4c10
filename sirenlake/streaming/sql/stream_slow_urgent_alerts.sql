SELECT DISTINCT cad_incident_id, final_call_type, incident_response_seconds_qy,
    call_type_description AS final_call_type_desc
FROM (FROM raw_rows WHERE COLUMNS('_indc$') = 'Y')
LEFT JOIN call_types ON call_type_code = final_call_type
WHERE cad_incident_id IS NOT NULL AND incident_response_seconds_qy >= 600
    AND final_severity_level_code IN ('1', '2', '3')
