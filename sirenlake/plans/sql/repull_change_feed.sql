WITH covered AS (
    FROM staged_scopes
    WHERE scope IN ('raw', 'repulled') AND cad_incident_id IS NOT NULL
        AND incident_datetime >= '2025-11-01' AND incident_datetime < '2026-02-01'
),
sides AS (
    SELECT scope, cad_incident_id, incident_close_datetime AS closed, to_json(covered) AS fields
    FROM covered
),
compared AS (
    SELECT cad_incident_id, old.closed AS old_close, new.closed AS new_close,
        CASE WHEN old.scope IS NULL THEN 'added' WHEN new.scope IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        [
            name FOR name IN json_keys(old.fields)[3:]
            IF (old.fields ->> name) IS DISTINCT FROM (new.fields ->> name)
        ] AS differing
    FROM (FROM sides WHERE scope = 'raw') AS old
    FULL JOIN (FROM sides WHERE scope = 'repulled') AS new USING (cad_incident_id)
)
SELECT cad_incident_id, change_type,
    if(change_type = 'changed', array_to_string(differing, ','), NULL) AS changed_columns,
    old_close, new_close
FROM compared
WHERE change_type != 'changed' OR len(differing) > 0
