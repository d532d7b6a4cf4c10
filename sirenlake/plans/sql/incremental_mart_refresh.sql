SELECT incident_date, borough, response_category,
    count(*) FILTER (scope = 'raw') AS total_before, count(*) FILTER (scope = 'both') AS total_after
FROM incident_scopes
WHERE scope IN ('raw', 'both')
GROUP BY ALL
