SELECT cad_incident_id, final_call_type, incident_response_seconds_qy,
    quantile_cont(seconds, 0.25) OVER call_type AS q1_seconds,
    quantile_cont(seconds, 0.75) OVER call_type AS q3_seconds,
    if(seconds > q3_seconds, 'high', 'low') AS side
FROM responses
WINDOW call_type AS (PARTITION BY final_call_type)
QUALIFY greatest(seconds - q3_seconds, q1_seconds - seconds) > 3 * (q3_seconds - q1_seconds)
