WITH pieces AS (
    SELECT incident_dispatch_area, assigned, hour_start,
        epoch(least(closed, hour_start + INTERVAL 1 HOUR) - greatest(assigned, hour_start))
            AS seconds
    FROM (
        SELECT incident_dispatch_area, first_assignment_datetime AS assigned,
            incident_close_datetime AS closed,
            unnest(range(date_trunc('hour', assigned), closed, INTERVAL 1 HOUR)) AS hour_start
        FROM staged
        WHERE assigned < closed AND incident_dispatch_area IS NOT NULL
    )
),
dates AS (SELECT DISTINCT assigned::DATE AS day FROM pieces),
busy_hours AS (
    SELECT incident_dispatch_area, dayofweek(hour_start) AS day_of_week,
        hour(hour_start) AS hour_of_day, sum(seconds) AS seconds
    FROM pieces
    WHERE hour_start::DATE IN (FROM dates)
    GROUP BY ALL
),
week AS (
    SELECT incident_dispatch_area, (number // 24)::INTEGER AS day_of_week,
        (number % 24)::INTEGER AS hour_of_day
    FROM (
        SELECT *, unnest(range(168)) AS number
        FROM (SELECT DISTINCT incident_dispatch_area FROM pieces)
    )
)
SELECT week.*, coalesce(seconds / 3600 / days, 0) AS avg_busy_crews,
    ceil(avg_busy_crews + 1.645 * sqrt(avg_busy_crews))::BIGINT AS crews_to_plan
FROM week
LEFT JOIN busy_hours USING (incident_dispatch_area, day_of_week, hour_of_day)
LEFT JOIN (SELECT dayofweek(day) AS day_of_week, count(*) AS days FROM dates GROUP BY ALL)
    USING (day_of_week)
