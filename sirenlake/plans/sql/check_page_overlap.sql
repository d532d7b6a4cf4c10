WITH kept_records AS (
    SELECT pull_id, trim(cad_incident_id, ' ' || chr(160)) AS id,
        count(DISTINCT page_offset) OVER (PARTITION BY pull_id, id) AS pages
    FROM response_records
    SEMI JOIN (FROM walked_pages WHERE kept AND run = 1) USING (pull_id, page_offset, attempt)
)
SELECT pull_id, count(*) AS records, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT id) FILTER (pages > 1) AS ids_on_several_pages
FROM kept_records
GROUP BY ALL
