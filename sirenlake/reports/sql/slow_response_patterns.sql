WITH baskets AS (
    SELECT seconds >= 600 AS slow, [
        'borough=' || borough, 'call=' || initial_call_type, 'held=' || held_indicator,
        'hour=' || hour(incident_datetime), 'severity=' || initial_severity_level_code
    ] AS items
    FROM responses
),
subsets AS (
    SELECT slow, [items[place + 1] FOR place IN range(5) IF (chosen >> place) & 1 = 1] AS subset
    FROM baskets, range(1, 32) AS choices (chosen)
)
SELECT array_to_string(subset, '|') AS pattern, count(*) AS responses,
    count(*) FILTER (slow) AS slow_responses, avg(slow::INTEGER) AS confidence,
    avg(slow::INTEGER) / (SELECT avg(slow::INTEGER) FROM baskets) AS lift
FROM subsets
WHERE list_count(subset) = len(subset)
GROUP BY subset
HAVING slow_responses * 1000 >= (SELECT count(*) FROM baskets) AND slow_responses * 2 >= count(*)
