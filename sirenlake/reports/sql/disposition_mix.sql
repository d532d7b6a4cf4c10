SELECT disposition_description AS disposition_desc,
    count(*) FILTER (borough = 'BROOKLYN') AS brooklyn,
    count(*) FILTER (borough = 'BRONX') AS bronx,
    count(*) FILTER (borough = 'MANHATTAN') AS manhattan,
    count(*) FILTER (borough = 'QUEENS') AS queens,
    count(*) FILTER (borough = 'RICHMOND / STATEN ISLAND') AS staten_island,
    count(*) - brooklyn - bronx - manhattan - queens - staten_island AS other_borough,
    count(*) AS total_incidents,
    count(*) / (SELECT count(*) FROM staged) AS share
FROM staged
LEFT JOIN dispositions USING (incident_disposition_code)
GROUP BY 1
