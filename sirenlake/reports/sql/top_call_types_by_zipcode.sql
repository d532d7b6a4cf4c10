SELECT zipcode, call_type_description AS final_call_type_desc, count(*) AS total_incidents,
    rank() OVER (PARTITION BY zipcode ORDER BY count(*) DESC) AS type_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY zipcode) AS share
FROM staged
JOIN call_types ON call_type_code = final_call_type
WHERE zipcode IS NOT NULL AND call_type_description IS NOT NULL
GROUP BY zipcode, call_type_description
QUALIFY type_rank <= 3
