SELECT borough, response_category, count(*) AS total_incidents FROM incidents GROUP BY ALL
