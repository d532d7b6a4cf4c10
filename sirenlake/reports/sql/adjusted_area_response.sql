WITH RECURSIVE fit AS (
    SELECT 0 AS sweep, incident_dispatch_area, initial_call_type, seconds,
        avg(seconds) OVER () AS overall, 0::DOUBLE AS area_effect
    FROM responses
    WHERE incident_dispatch_area IS NOT NULL AND initial_call_type IS NOT NULL
    UNION ALL
    SELECT sweep + 1, incident_dispatch_area, initial_call_type, seconds, overall,
        avg(seconds - overall - type_effect) OVER (PARTITION BY incident_dispatch_area)
    FROM (
        SELECT *,
            avg(seconds - overall - area_effect) OVER (PARTITION BY initial_call_type)
                AS type_effect
        FROM fit
        WHERE sweep < 20
    )
)
SELECT incident_dispatch_area, count(*) AS valid_responses, avg(seconds) AS raw_mean_seconds,
    max(overall + area_effect) AS adjusted_mean_seconds
FROM fit
WHERE sweep = 20
GROUP BY ALL
