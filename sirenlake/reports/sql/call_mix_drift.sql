WITH mixes AS (
    SELECT borough, incident_month, histogram(final_call_type) AS mix, count(*) AS n
    FROM incidents
    WHERE incident_month IS NOT NULL AND final_call_type IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT this.borough, this.incident_month, code, this.n * past.n AS scale,
        coalesce(this.mix[code], 0)::HUGEINT * past.n - coalesce(past.mix[code], 0) * this.n AS rise
    FROM mixes AS this
    JOIN mixes AS past ON past.borough = this.borough
        AND past.incident_month = this.incident_month - INTERVAL 1 MONTH,
        unnest(list_distinct(map_keys(this.mix) || map_keys(past.mix))) AS codes (code)
)
SELECT borough, incident_month, sum(abs(rise) / scale) / 2 AS drift,
    first(code ORDER BY rise DESC, code) AS top_riser, max(rise / scale) AS top_rise
FROM changes
GROUP BY ALL
