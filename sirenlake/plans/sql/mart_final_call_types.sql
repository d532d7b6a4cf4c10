SELECT call_type_description AS final_call_type_desc, count(*) AS total_incidents
FROM staged
LEFT JOIN call_types ON call_type_code = final_call_type
GROUP BY ALL
