SELECT borough, incident_month,
    (row_number() OVER (
        PARTITION BY borough, incident_month ORDER BY seconds DESC, cad_incident_id
    ))::INTEGER AS place,
    cad_incident_id, incident_response_seconds_qy, held_indicator,
    call_type_description AS final_call_type_desc
FROM responses
LEFT JOIN call_types ON call_type_code = final_call_type
WHERE incident_month IS NOT NULL
QUALIFY place <= 10
