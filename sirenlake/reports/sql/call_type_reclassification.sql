SELECT initial_call_type, final_call_type, count(*) AS total_incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY initial_call_type) AS share,
    bool_and(first_listed.call_type_description = last_listed.call_type_description)
        AS same_description
FROM staged
LEFT JOIN call_types AS first_listed ON first_listed.call_type_code = initial_call_type
LEFT JOIN call_types AS last_listed ON last_listed.call_type_code = final_call_type
WHERE initial_call_type IS NOT NULL AND final_call_type IS NOT NULL
GROUP BY initial_call_type, final_call_type
