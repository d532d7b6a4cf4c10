WITH months AS (
    SELECT borough, date_trunc('month', incident_date)::DATE AS incident_month,
        sum(total_incidents)::BIGINT AS n
    FROM borough_days
    GROUP BY ALL
)
SELECT this.borough, this.incident_month, this.n AS total_incidents,
    this.n - last_month.n AS mom_change,
    mom_change / nullif(last_month.n, 0) AS mom_growth,
    (this.n - last_year.n) / nullif(last_year.n, 0) AS yoy_growth
FROM months AS this
LEFT JOIN months AS last_month ON last_month.borough = this.borough
    AND last_month.incident_month = this.incident_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.borough = this.borough
    AND last_year.incident_month = this.incident_month - INTERVAL 1 YEAR
