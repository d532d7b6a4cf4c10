WITH spans AS (
    SELECT incident_dispatch_area AS area, incident_datetime AS opened,
        incident_close_datetime AS closed,
        unnest(range(incident_date::TIMESTAMP, closed, INTERVAL 1 DAY))::DATE AS open_on
    FROM incidents
),
loads AS (
    SELECT cad_incident_id, borough, seconds, held_indicator, count(opened) AS open_load
    FROM responses
    LEFT JOIN spans ON area = incident_dispatch_area AND open_on = incident_date
        AND opened < incident_datetime AND closed > incident_datetime
    WHERE incident_datetime IS NOT NULL AND incident_dispatch_area IS NOT NULL
    GROUP BY ALL
)
SELECT borough, open_load, count(*) AS valid_responses, avg(seconds) AS avg_response_seconds,
    count(*) FILTER (held_indicator = 'Y') / count(*) AS held_share
FROM loads
GROUP BY ALL
