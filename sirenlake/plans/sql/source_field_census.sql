WITH mentions AS (
    SELECT entry.key AS field_name, arg_max(entry.type, entry.id) AS json_type
    FROM document_objects, json_each(object) AS entry
    WHERE http_status = 200
    GROUP BY request_id, record_no, entry.key
),
fields AS (
    SELECT column_name AS field_name, true AS listed
    FROM (DESCRIBE SELECT * EXCLUDE (run_id, ingestion_time) FROM raw_incidents)
)
SELECT field_name, listed IS NOT NULL AS declared,
    count(json_type) AS records_with_key,
    count(*) FILTER (json_type != 'NULL') AS records_with_value,
    count(*) FILTER (json_type NOT IN ('NULL', 'VARCHAR')) AS non_text_values
FROM mentions
FULL JOIN fields USING (field_name)
GROUP BY ALL
