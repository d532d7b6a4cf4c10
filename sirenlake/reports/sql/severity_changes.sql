SELECT initial_call_type,
    count(*) FILTER (shift < 0) AS upgraded, count(*) FILTER (shift > 0) AS downgraded,
    count(*) FILTER (shift = 0) AS unchanged, count(*) FILTER (shift IS NULL) AS unrated,
    avg((shift < 0)::INTEGER) AS upgrade_rate,
    avg(valid_seconds) FILTER (shift < 0) AS avg_upgraded_seconds
FROM (
    SELECT *, try_cast(regexp_extract(final_severity_level_code, '^[0-9]$') AS INTEGER)
        - try_cast(regexp_extract(initial_severity_level_code, '^[0-9]$') AS INTEGER) AS shift
    FROM incidents
)
GROUP BY ALL
