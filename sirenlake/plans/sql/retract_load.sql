WITH versions AS (
    SELECT *,
        run_id IN (
            SELECT run_id FROM raw_incidents WHERE strftime(ingestion_time, '%Y-%m') = '2025-12'
        ) AS withdrawn,
        struct_pack(*COLUMNS(* EXCLUDE (run_id, ingestion_time, place))) AS version
    FROM loaded_versions
    WHERE scope = 'raw'
),
winners_around AS (
    SELECT cad_incident_id,
        count(*) FILTER (withdrawn) AS withdrawn_rows,
        count(*) FILTER (NOT withdrawn) AS remaining_rows,
        arg_min(version, place) AS old,
        arg_min(version, place) FILTER (NOT withdrawn) AS new
    FROM versions
    GROUP BY cad_incident_id
),
judged AS (
    SELECT *, coalesce(old.borough != 'UNKNOWN', false) AS was_staged,
        coalesce(new.borough != 'UNKNOWN', false) AS is_staged
    FROM winners_around
    WHERE withdrawn_rows > 0
)
SELECT cad_incident_id, withdrawn_rows, remaining_rows,
    CASE WHEN was_staged AND NOT is_staged THEN 'removed'
        WHEN is_staged AND NOT was_staged THEN 'restored'
        WHEN is_staged AND old IS DISTINCT FROM new THEN 'changed'
        ELSE 'unchanged' END AS effect,
    if(is_staged, new.incident_close_datetime, NULL) AS incident_close_datetime,
    if(is_staged, new.borough, NULL) AS borough,
    if(is_staged, new.final_call_type, NULL) AS final_call_type
FROM judged
