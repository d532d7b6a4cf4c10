SELECT * REPLACE (incident_total::BIGINT AS incident_total) FROM built_relations
