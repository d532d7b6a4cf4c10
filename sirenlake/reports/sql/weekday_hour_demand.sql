WITH hours AS (
    SELECT borough, (slot // 24)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour_of_day
    FROM (SELECT DISTINCT borough FROM borough_days), range(168) AS week (slot)
),
counts AS (
    SELECT hours.*, count(incident_datetime) AS total_incidents
    FROM hours
    LEFT JOIN staged ON staged.borough = hours.borough
        AND dayofweek(incident_datetime) = day_of_week AND hour(incident_datetime) = hour_of_day
    GROUP BY ALL
)
SELECT *, total_incidents / sum(total_incidents) OVER (PARTITION BY borough) AS share,
    total_incidents / nullif((
        SELECT count(DISTINCT incident_date) FROM borough_days
        WHERE dayofweek(incident_date) = day_of_week
    ), 0) AS avg_incidents
FROM counts
