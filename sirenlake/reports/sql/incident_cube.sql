SELECT grouping(borough, incident_month, final_severity_level_code, response_category)::INTEGER
        AS rolled_up,
    borough, incident_month, final_severity_level_code, response_category,
    count(*) AS total_incidents, count(valid_seconds) AS valid_responses,
    avg(valid_seconds) AS avg_response_seconds
FROM incidents
GROUP BY CUBE (borough, incident_month, final_severity_level_code, response_category)
HAVING total_incidents > 0
