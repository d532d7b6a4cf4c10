SELECT call_type_description AS inital_call_type_desc, count(*) AS total_incidents
FROM staged
LEFT JOIN call_types ON call_type_code = initial_call_type
GROUP BY ALL
