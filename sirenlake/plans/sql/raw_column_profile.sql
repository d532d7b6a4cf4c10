SELECT column_name,
    count(*) FILTER (present AND value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ' || chr(160)) = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    CASE WHEN column_name LIKE '%datetime' THEN count(value) - count(try_cast(value AS TIMESTAMP))
        WHEN regexp_matches(column_name, '(_qy|precinct|district)$')
        THEN count(value) - count(try_cast(value AS INTEGER))
    END AS unreadable_count
FROM (DESCRIBE SELECT * EXCLUDE (run_id, ingestion_time) FROM raw_incidents)
LEFT JOIN (
    SELECT *, true AS present
    FROM raw_incidents
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_time))))
) USING (column_name)
GROUP BY column_name
