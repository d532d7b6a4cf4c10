SELECT code AS call_type_code, description AS call_type_description
FROM delivered_codes
WHERE file_name = 'call_types.csv'
