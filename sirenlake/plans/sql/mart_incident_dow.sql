SELECT borough, strftime(incident_date, '%w') AS day_of_week_of_incident,
    count(*) AS total_incidents
FROM incidents
GROUP BY ALL
