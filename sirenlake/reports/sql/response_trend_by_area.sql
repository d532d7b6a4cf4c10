WITH moments AS (
    SELECT incident_dispatch_area, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
        nullif(n * sum(x * x) - sum(x) * sum(x), 0) AS xx,
        nullif(n * sum(y * y) - sum(y) * sum(y), 0) AS yy,
        n * sum(x * y) - sum(x) * sum(y) AS xy
    FROM (SELECT *, incident_date - DATE '2025-05-01' AS x, seconds::BIGINT AS y FROM responses)
    WHERE incident_dispatch_area IS NOT NULL AND x IS NOT NULL
    GROUP BY 1
)
SELECT incident_dispatch_area, n AS valid_responses, xy / xx AS slope_per_day,
    mean_y - slope_per_day * mean_x AS intercept_seconds, xy / sqrt(xx) / sqrt(yy) AS correlation
FROM moments
