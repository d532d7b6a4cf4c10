WITH votes AS (
    SELECT zipcode, borough, count(*) AS n
    FROM staged
    WHERE borough IN (FROM accepted_boroughs)
    GROUP BY ALL
)
SELECT cad_incident_id, zipcode,
    first(votes.borough ORDER BY n DESC, votes.borough) AS inferred_borough,
    coalesce(sum(n), 0)::BIGINT AS witnesses, max(n) / sum(n) AS agreement
FROM winners
LEFT JOIN votes USING (zipcode)
WHERE scope = 'raw' AND coalesce(winners.borough, 'UNKNOWN') = 'UNKNOWN'
GROUP BY ALL
