WITH minutes AS (
    SELECT initial_severity_level_code, floor(wait / 60)::BIGINT AS wait_minute,
        (sum(count(*)) OVER (PARTITION BY initial_severity_level_code ORDER BY wait_minute DESC))
            ::BIGINT AS at_risk,
        count(first_on_scene_datetime) AS arrived,
        count(*) - arrived AS censored
    FROM (
        SELECT *, epoch(
            coalesce(first_on_scene_datetime, incident_close_datetime) - incident_datetime
        ) AS wait
        FROM staged
    )
    WHERE wait >= 0
    GROUP BY 1, 2
)
SELECT *, product(1 - arrived / at_risk)
    OVER (PARTITION BY initial_severity_level_code ORDER BY wait_minute) AS still_waiting
FROM minutes
