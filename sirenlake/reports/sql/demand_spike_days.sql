SELECT this.borough, this.incident_date, this.total_incidents,
    avg(past.total_incidents) AS baseline_mean,
    stddev_samp(past.total_incidents) AS baseline_stddev,
    (this.total_incidents - baseline_mean) / baseline_stddev AS z_score
FROM borough_days AS this
JOIN borough_days AS past
    ON past.borough = this.borough AND this.incident_date - past.incident_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING count(*) = 28 AND count(DISTINCT past.total_incidents) > 1 AND z_score > 3 + 1e-12
