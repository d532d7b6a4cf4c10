SELECT pull_id, page_offset, record_no, attempt, landed_in_run, cad_incident_id, incident_datetime
FROM response_records
JOIN (
    SELECT pull_id, page_offset, attempt, min(run) AS landed_in_run
    FROM walked_pages
    WHERE kept
    GROUP BY ALL
) USING (pull_id, page_offset, attempt)
