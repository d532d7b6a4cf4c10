WITH latest AS (
    SELECT cad_incident_id, place,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingestion_time, place)))) AS version
    FROM ranked_versions
    WHERE scope = 'raw' AND cad_incident_id IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY cad_incident_id
        ORDER BY incident_close_datetime DESC, first_assignment_datetime DESC,
            incident_datetime DESC
    )
),
ties AS (
    SELECT cad_incident_id, count(*) AS tied_rows, list(version ORDER BY place) AS ranked
    FROM latest
    GROUP BY cad_incident_id
    HAVING count(DISTINCT version) > 1
)
SELECT cad_incident_id, tied_rows, array_to_string([
    name FOR name IN json_keys(ranked[1])
    IF list_bool_or([(ranked[1] ->> name) IS DISTINCT FROM (other ->> name) FOR other IN ranked])
], ',') AS disputed_columns
FROM ties
