SELECT column_name, used.code, old.description AS old_description,
    new.description AS new_description, incidents
FROM code_usage AS used
LEFT JOIN listed_codes AS old USING (column_name, code)
LEFT JOIN delivered_codes AS new ON new.code = used.code
    AND new.file_name = if(column_name LIKE '%call_type', 'call_types.csv', 'dispositions.csv')
WHERE old.description IS DISTINCT FROM new.description
