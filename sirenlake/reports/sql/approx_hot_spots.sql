SELECT zipcode, final_call_type, count(*) AS approx_incidents,
    (sum(count(*)) OVER ())::BIGINT AS all_incidents
FROM staged
WHERE zipcode IS NOT NULL AND final_call_type IS NOT NULL
GROUP BY zipcode, final_call_type
QUALIFY approx_incidents * 1000 >= all_incidents
