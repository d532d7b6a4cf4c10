WITH RECURSIVE slow_days AS (
    SELECT incident_dispatch_area, incident_date, count(*) AS n, sum(seconds) AS total
    FROM responses
    WHERE incident_dispatch_area IS NOT NULL AND incident_date IS NOT NULL
    GROUP BY ALL
    HAVING total / n >= 600
),
streaks AS (
    SELECT *, incident_date AS first_date
    FROM slow_days AS this
    ANTI JOIN slow_days AS past ON past.incident_dispatch_area = this.incident_dispatch_area
        AND past.incident_date = this.incident_date - 1
    UNION ALL
    SELECT slow_days.*, first_date
    FROM streaks
    JOIN slow_days ON slow_days.incident_dispatch_area = streaks.incident_dispatch_area
        AND slow_days.incident_date = streaks.incident_date + 1
)
SELECT incident_dispatch_area, first_date, max(incident_date) AS last_date,
    count(*)::INTEGER AS streak_days, sum(n)::BIGINT AS valid_responses,
    sum(total) / sum(n) AS avg_response_seconds
FROM streaks
GROUP BY ALL
HAVING streak_days >= 2
