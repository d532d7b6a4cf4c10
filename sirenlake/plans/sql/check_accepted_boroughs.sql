SELECT layer, borough, count(*) AS n_records
FROM (
    SELECT 'raw' AS layer, borough FROM raw_incidents
    UNION ALL SELECT 'staged', borough FROM staged
)
WHERE borough NOT IN (FROM accepted_boroughs)
GROUP BY ALL
