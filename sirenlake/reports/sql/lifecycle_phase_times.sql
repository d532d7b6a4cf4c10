WITH phases AS (
    SELECT borough,
        unnest(['dispatch', 'activation', 'travel', 'on_scene', 'transport', 'handover']) AS phase,
        unnest([epoch(times[place + 1] - times[place]) FOR place IN range(1, 7)]) AS length
    FROM (SELECT borough, [*COLUMNS('_datetime$')] AS times FROM staged)
)
SELECT borough, phase, count(measured) AS measured_count,
    count(*) - count(measured) AS negative_count, avg(measured) AS avg_seconds,
    median(measured) AS median_seconds, max(measured) AS max_seconds
FROM (SELECT *, if(length >= 0, length, NULL) AS measured FROM phases WHERE length IS NOT NULL)
GROUP BY ALL
