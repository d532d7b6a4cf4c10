SELECT relation_name,
    if(relation_name LIKE 'seed%' OR relation_name = 'stage_incidents', 1, 2) AS built_in_run,
    row_count
FROM built_relations
