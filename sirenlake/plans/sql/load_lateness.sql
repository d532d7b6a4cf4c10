WITH sightings AS (
    SELECT ingestion_time, cad_incident_id, count(*) AS n, min(incident_datetime) AS opened
    FROM raw_rows
    GROUP BY ALL
),
judged AS (
    SELECT *,
        cad_incident_id IS NOT NULL AND NOT EXISTS (
            FROM sightings AS other
            WHERE other.cad_incident_id = this.cad_incident_id
                AND other.ingestion_time < this.ingestion_time
        ) AS is_new,
        (SELECT max(ingestion_time) FROM sightings WHERE ingestion_time < this.ingestion_time)
            AS previous_load
    FROM sightings AS this
)
SELECT ingestion_time, sum(n)::BIGINT AS row_count,
    count(*) FILTER (is_new) AS new_ids,
    count(cad_incident_id) FILTER (NOT is_new) AS returning_ids,
    count(*) FILTER (is_new AND opened < previous_load) AS late_ids,
    (max(ingestion_time::DATE - opened::DATE) FILTER (is_new))::INTEGER AS max_lag_days
FROM judged
GROUP BY ALL
