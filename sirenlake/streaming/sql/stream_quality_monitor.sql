SELECT run_id, count(*) AS row_count,
    count(*) - count(cad_incident_id) AS null_ids,
    count(*) - count(incident_datetime) AS bad_times,
    count(*) - count(nullif(borough, 'UNKNOWN')) AS unknown_boroughs,
    count(nullif(borough, 'UNKNOWN')) - count(name) AS unaccepted_boroughs,
    count(name) FILTER (cad_incident_id IS NOT NULL AND incident_datetime IS NOT NULL) AS clean_rows
FROM raw_rows
LEFT JOIN accepted_boroughs ON name = borough
GROUP BY ALL
