WITH RECURSIVE calls AS (
    SELECT cad_incident_id AS id, incident_datetime AS opened, initial_call_type,
        unnest(['zipcode ' || zipcode, 'precinct ' || policeprecinct]) AS place
    FROM staged
    WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.id, other.id AS linked, other.opened
    FROM calls AS one
    JOIN calls AS other USING (initial_call_type, place)
    WHERE abs(epoch(one.opened - other.opened)) <= 600
),
reach AS (
    FROM links
    UNION
    SELECT reach.id, links.linked, links.opened FROM reach JOIN links ON links.id = reach.linked
)
SELECT id AS cad_incident_id, min(linked) AS cluster_id, count(*) AS cluster_size,
    min(opened) AS first_call_at, max(opened) AS last_call_at
FROM reach
GROUP BY ALL
HAVING cluster_size >= 2
