WITH months AS (
    SELECT coalesce(month(incident_date), 13) AS place, count(cad_incident_id) AS n
    FROM incidents
    GROUP BY ALL
)
SELECT nullif(this.place, 13) AS month_of_incident, this.n AS total_incidents,
    this.n - before.n AS mom_change, if(before.n > 0, mom_change / before.n, NULL) AS mom_pct_change
FROM months AS this
ASOF LEFT JOIN months AS before ON this.place > before.place
