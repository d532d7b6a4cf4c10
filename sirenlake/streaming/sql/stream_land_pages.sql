SELECT * EXCLUDE (pull_id, page_offset, attempt) FROM response_records
