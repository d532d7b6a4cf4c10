WITH calls AS (
    SELECT *, coalesce(epoch(opened - lag(opened) OVER in_order) > 600, true) AS starts
    FROM (
        SELECT zipcode, initial_call_type, cad_incident_id, incident_datetime AS opened
        FROM raw_rows
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY zipcode, initial_call_type ORDER BY opened)
),
numbered AS (
    SELECT *, count(*) FILTER (starts)
        OVER (PARTITION BY zipcode, initial_call_type ORDER BY opened) AS session_no
    FROM calls
)
SELECT zipcode, initial_call_type, min(opened) AS first_call_at, max(opened) AS last_call_at,
    count(DISTINCT cad_incident_id) AS incidents
FROM numbered
GROUP BY zipcode, initial_call_type, session_no
HAVING count(DISTINCT cad_incident_id) >= 3
