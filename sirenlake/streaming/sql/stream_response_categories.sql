SELECT borough, response_category, count(*) AS total_incidents
FROM incident_scopes
WHERE scope = 'both'
GROUP BY ALL
