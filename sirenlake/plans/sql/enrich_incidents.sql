SELECT * EXCLUDE (scope, incident_date, incident_month, seconds, response_category, valid_seconds),
    dayofweek(incident_date) AS day_of_week_of_incident,
    month(incident_date) AS month_of_incident,
    year(incident_date) AS year_of_incident,
    hour(incident_datetime) AS hour_of_incident,
    response_category,
    (
        SELECT disposition_description FROM dispositions
        WHERE dispositions.incident_disposition_code = incidents.incident_disposition_code
    ) AS disposition_desc,
    (SELECT call_type_description FROM call_types WHERE call_type_code = initial_call_type)
        AS inital_call_type_desc,
    (SELECT call_type_description FROM call_types WHERE call_type_code = final_call_type)
        AS final_call_type_desc
FROM incidents
