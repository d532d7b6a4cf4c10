SELECT district_kind, district, count(*) AS total_incidents,
    count(valid_seconds) AS valid_responses, avg(valid_seconds) AS avg_response_seconds,
    avg((valid_seconds >= 600)::INTEGER) AS slow_share,
    rank() OVER (PARTITION BY district_kind ORDER BY count(*) DESC) AS demand_rank
FROM (UNPIVOT incidents ON COLUMNS('precinct$|district$') INTO NAME district_kind VALUE district)
GROUP BY district_kind, district
