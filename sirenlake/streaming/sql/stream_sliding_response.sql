WITH reports AS (
    SELECT DISTINCT cad_incident_id, incident_datetime, borough,
        incident_response_seconds_qy AS seconds
    FROM raw_rows
    WHERE COLUMNS('_indc$') = 'Y' AND borough != 'UNKNOWN'
)
SELECT borough,
    time_bucket(INTERVAL 15 MINUTE, incident_datetime) - to_minutes(back) AS window_start,
    count(*) AS reports, avg(seconds) AS avg_response_seconds,
    count(*) FILTER (seconds >= 600) AS slow_reports
FROM (FROM reports WHERE COLUMNS(*) IS NOT NULL), range(0, 60, 15) AS quarters (back)
GROUP BY ALL
