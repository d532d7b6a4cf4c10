SELECT borough, date_trunc('hour', incident_datetime) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT cad_incident_id) AS incidents
FROM raw_rows
WHERE cad_incident_id IS NOT NULL AND incident_datetime IS NOT NULL AND borough != 'UNKNOWN'
GROUP BY borough, window_start
