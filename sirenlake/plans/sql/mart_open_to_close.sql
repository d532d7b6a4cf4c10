SELECT avg(epoch_us(incident_datetime) - epoch_us(incident_close_datetime)) / 1e6
    AS avg_incident_open_to_close_time
FROM staged
