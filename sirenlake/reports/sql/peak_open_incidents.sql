WITH spans AS (
    SELECT borough, incident_datetime AS opened, incident_close_datetime AS closed,
        unnest(range(incident_date::TIMESTAMP, incident_close_datetime, INTERVAL 1 DAY)) AS midnight
    FROM incidents
    WHERE incident_close_datetime > incident_datetime
),
levels AS (
    SELECT borough, midnight, instant, count(*) AS level
    FROM (SELECT DISTINCT borough, midnight, greatest(opened, midnight) AS instant FROM spans)
    JOIN spans USING (borough, midnight)
    WHERE opened <= instant AND instant < closed
    GROUP BY ALL
)
SELECT borough, midnight::DATE AS calendar_date, max(level) AS peak_open,
    first(instant ORDER BY level DESC, instant) AS peak_at,
    max(if(instant = midnight, level, 0)) AS open_at_midnight
FROM levels
GROUP BY ALL
