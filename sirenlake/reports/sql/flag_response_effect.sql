SELECT borough, flag_name,
    count(*) FILTER (flag = 'Y') AS flagged, count(*) - flagged AS unflagged,
    avg(seconds) FILTER (flag = 'Y') AS avg_flagged_seconds,
    avg(seconds) FILTER (flag IS DISTINCT FROM 'Y') AS avg_unflagged_seconds,
    avg_flagged_seconds - avg_unflagged_seconds AS extra_seconds
FROM responses
UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (COLUMNS('_indicator$')))
GROUP BY borough, flag_name
