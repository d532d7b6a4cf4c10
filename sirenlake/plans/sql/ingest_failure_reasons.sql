WITH pages AS (
    FROM walked_pages
    WHERE run = 1
    QUALIFY kept OR page_offset = min(page_offset) FILTER (NOT kept) OVER (PARTITION BY pull_id)
)
SELECT request_id, pull_id, page_offset, request.attempt, http_status,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status != 200 THEN 'http_error'
        ELSE 'bad_body' END AS reason,
    coalesce(CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN body ->> '$.message' END
    END, body) AS error_text,
    pages.attempt IS NULL AS stopped_pull
FROM api_pages AS request
JOIN pages USING (pull_id, page_offset)
WHERE request.attempt < coalesce(pages.attempt, 4)
