SELECT winner.cad_incident_id,
    CASE WHEN winner.borough IS NULL THEN 'null_borough'
        WHEN winner.borough = 'UNKNOWN' THEN 'unknown_borough'
        ELSE 'superseded' END AS reason,
    count(*) AS raw_rows,
    count(*) - (reason = 'superseded')::INTEGER AS rejected_rows
FROM winners AS winner
JOIN raw_rows ON raw_rows.cad_incident_id IS NOT DISTINCT FROM winner.cad_incident_id
WHERE scope = 'raw'
GROUP BY winner.cad_incident_id, winner.borough
HAVING rejected_rows > 0
