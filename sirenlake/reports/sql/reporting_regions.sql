WITH RECURSIVE pairs AS (
    SELECT zipcode, policeprecinct, count(*) AS n,
        10 * n >= sum(n) OVER (PARTITION BY zipcode) AS tied
    FROM staged
    WHERE policeprecinct IS NOT NULL AND regexp_full_match(zipcode, '[0-9]{5}')
    GROUP BY zipcode, policeprecinct
),
reach AS (
    SELECT zipcode, zipcode AS member FROM pairs
    UNION
    SELECT reach.zipcode, other.zipcode
    FROM reach
    JOIN pairs AS one ON one.zipcode = member AND one.tied
    JOIN pairs AS other ON other.policeprecinct = one.policeprecinct AND other.tied
)
SELECT reach.zipcode, min(member) AS region_id, count(DISTINCT member) AS region_zipcodes,
    count(DISTINCT policeprecinct) FILTER (tied) AS region_precincts,
    sum(n)::BIGINT AS region_incidents
FROM reach
JOIN pairs ON pairs.zipcode = member
GROUP BY ALL
