SELECT *, failures = 0 AS passed
FROM (
    SELECT 'unique_id' AS test_name, count(DISTINCT cad_incident_id) AS failures,
        count(cad_incident_id) AS failing_rows
    FROM (FROM staged QUALIFY count(*) OVER (PARTITION BY cad_incident_id) > 1)
    UNION ALL
    SELECT 'not_null_id', count(*), count(*) FROM staged WHERE cad_incident_id IS NULL
    UNION ALL
    SELECT 'accepted_borough', count(DISTINCT borough), count(*)
    FROM staged
    WHERE borough NOT IN (FROM accepted_boroughs)
)
