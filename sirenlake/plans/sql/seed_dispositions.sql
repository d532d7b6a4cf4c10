SELECT code AS incident_disposition_code, description AS disposition_description
FROM delivered_codes
WHERE file_name = 'dispositions.csv'
