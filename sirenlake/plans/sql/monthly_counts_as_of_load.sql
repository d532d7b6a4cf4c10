WITH loads AS (
    SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS next_load
    FROM (SELECT DISTINCT ingestion_time AS as_of FROM raw_incidents)
),
standing AS (
    SELECT as_of, next_load, incident_datetime, borough
    FROM ranked_versions
    JOIN loads ON ingestion_time <= as_of
    WHERE scope = 'raw'
    QUALIFY place = min(place) OVER (PARTITION BY cad_incident_id, as_of)
),
counts AS (
    SELECT as_of, next_load, date_trunc('month', incident_datetime)::DATE AS incident_month,
        count(*) AS n
    FROM standing
    WHERE borough != 'UNKNOWN'
    GROUP BY ALL
)
SELECT as_of, incident_month, sum(now)::BIGINT AS total_incidents,
    sum(now - before)::BIGINT AS revision
FROM (
    SELECT as_of, incident_month, n AS now, 0 AS before FROM counts
    UNION ALL SELECT next_load, incident_month, 0, n FROM counts WHERE next_load IS NOT NULL
)
GROUP BY ALL
