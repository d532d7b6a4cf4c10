SELECT incident_dispatch_area, hour_start, count(*) AS active_incidents,
    sum(epoch(least(closed, hour_start + INTERVAL 1 HOUR) - greatest(assigned, hour_start)))
        AS busy_seconds
FROM (
    SELECT incident_dispatch_area, first_assignment_datetime AS assigned,
        incident_close_datetime AS closed,
        unnest(range(date_trunc('hour', assigned), closed, INTERVAL 1 HOUR)) AS hour_start
    FROM staged
    WHERE closed > assigned
)
GROUP BY ALL
