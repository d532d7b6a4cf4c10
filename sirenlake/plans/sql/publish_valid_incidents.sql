SELECT incident_month,
    count(cad_incident_id) FILTER (name IS NOT NULL) AS published,
    count(*) FILTER (cad_incident_id IS NULL) AS quarantined_null_id,
    count(cad_incident_id) FILTER (name IS NULL) AS quarantined_borough
FROM incidents
LEFT JOIN accepted_boroughs ON name = borough
GROUP BY ALL
