WITH steps AS (
    SELECT to_json(lag(version) OVER loads) AS earlier, to_json(version) AS later,
        valid_from::DATE - (min(valid_from) OVER loads)::DATE AS delay
    FROM version_changes
    WINDOW loads AS (PARTITION BY cad_incident_id ORDER BY valid_from)
),
fields AS (
    SELECT column_name, delay, earlier ->> column_name AS old, later ->> column_name AS new
    FROM (SELECT *, unnest(json_keys(earlier)) AS column_name FROM steps)
)
SELECT column_name,
    count(*) - count(old) AS filled, count(*) - count(new) AS cleared, count(old || new) AS changed,
    avg(delay) AS avg_delay_days, max(delay)::INTEGER AS max_delay_days
FROM fields
WHERE old IS DISTINCT FROM new
GROUP BY ALL
