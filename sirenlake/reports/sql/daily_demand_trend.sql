SELECT this.borough, this.incident_date, this.total_incidents,
    CASE WHEN count(*) >= 7
        THEN avg(past.total_incidents) FILTER (past.incident_date > this.incident_date - 7)
    END AS avg_7_days,
    max(this.total_incidents - past.total_incidents)
        FILTER (past.incident_date = this.incident_date - 7) AS change_vs_last_week,
    (sum(past.total_incidents) FILTER (year(past.incident_date) = year(this.incident_date)))::BIGINT
        AS year_to_date
FROM borough_days AS this
JOIN borough_days AS past
    ON past.borough = this.borough AND past.incident_date <= this.incident_date
GROUP BY 1, 2, 3
