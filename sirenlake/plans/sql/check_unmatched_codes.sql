SELECT *, EXISTS (
    FROM listed_codes AS listed
    WHERE listed.column_name = used.column_name
        AND listed.code = upper(trim(used.code, ' ' || chr(160)))
) AS fixable
FROM code_usage AS used
ANTI JOIN listed_codes USING (column_name, code)
