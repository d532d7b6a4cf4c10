WITH sizes AS (SELECT borough, count(*) AS n FROM staged GROUP BY ALL)
SELECT borough, n AS total_incidents,
    1 + (SELECT count(*) FROM sizes AS other WHERE other.n > sizes.n) AS rank
FROM sizes
