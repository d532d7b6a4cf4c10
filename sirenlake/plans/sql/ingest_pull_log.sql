WITH pages AS (
    SELECT *, min(page_offset) FILTER (NOT kept) OVER (PARTITION BY pull_id) AS stop_offset, (
        SELECT count(*) FROM api_pages AS request
        WHERE (request.pull_id, request.page_offset) = (page.pull_id, page.page_offset)
            AND request.attempt < coalesce(page.attempt, 4)
    ) AS failures
    FROM walked_pages AS page
    WHERE run = 1
)
SELECT pull_id,
    CASE WHEN stop_offset IS NULL THEN 'unfinished'
        WHEN bool_or(page_offset = stop_offset AND size = 0) THEN 'complete'
        ELSE 'failed' END AS outcome,
    stop_offset,
    count(*) FILTER (kept) AS pages_kept,
    sum(if(kept, size, 0))::BIGINT AS records,
    sum(if(kept OR page_offset = stop_offset, failures, 0))::BIGINT AS failed_attempts
FROM pages
GROUP BY pull_id, stop_offset
