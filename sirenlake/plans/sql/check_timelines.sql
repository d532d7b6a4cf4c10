WITH clocks AS (SELECT *, [*COLUMNS('_datetime$')] AS times FROM staged),
moments AS (
    SELECT cad_incident_id, unnest(times) AS moment, unnest(range(7)) AS place FROM clocks
)
SELECT earlier.cad_incident_id, 'out_of_order' AS rule_name,
    max(epoch(earlier.moment - later.moment)) AS off_by_seconds
FROM moments AS earlier
JOIN moments AS later ON earlier.cad_incident_id IS NOT DISTINCT FROM later.cad_incident_id
WHERE earlier.place < later.place AND earlier.moment > later.moment
GROUP BY ALL
UNION ALL
FROM (
    SELECT cad_incident_id, unnest(['dispatch', 'travel', 'response']), unnest([
        dispatch_response_seconds_qy - epoch(times[2] - times[1]),
        incident_travel_tm_seconds_qy - epoch(times[4] - times[2]),
        incident_response_seconds_qy - epoch(times[4] - times[1])
    ]) AS error
    FROM clocks
)
WHERE abs(error) > 1
