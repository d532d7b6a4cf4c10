WITH openings AS (
    SELECT borough, incident_datetime FROM staged WHERE borough IN (FROM accepted_boroughs)
    UNION
    SELECT name, unnest((SELECT [min(incident_datetime), max(incident_datetime)] FROM staged))
    FROM accepted_boroughs
),
gaps AS (
    SELECT borough,
        lag(incident_datetime) OVER (PARTITION BY borough ORDER BY incident_datetime)
            AS silent_from,
        incident_datetime AS silent_until, epoch(silent_until - silent_from) AS silent_seconds
    FROM openings
)
SELECT borough, (row_number() OVER longest_first)::INTEGER AS place, * EXCLUDE (borough)
FROM gaps
WHERE silent_seconds IS NOT NULL
WINDOW longest_first AS (PARTITION BY borough ORDER BY silent_seconds DESC, silent_from)
QUALIFY place <= 10
