SELECT borough,
    count(*) FILTER (special_event_indicator = 'Y') AS total_incidents_during_special_events
FROM staged
GROUP BY ALL
HAVING total_incidents_during_special_events > 0
