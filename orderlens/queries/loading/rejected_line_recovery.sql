-- One step of the recursion joins one field to the address, or drops one empty last field.
WITH RECURSIVE rejected AS (
    SELECT file_name, line_no, folder, fields, len(header) AS width,
           least(list_position(header, 'address'), list_position(header, 'shipAddress')) AS place,
           least(list_position(header, 'country'), list_position(header, 'shipCountry')) AS country
    FROM {{csv_data_lines}}
    WHERE is_rejected
), steps AS (
    FROM rejected
    UNION ALL
    SELECT * REPLACE (
        if(
            fields[place + 1] LIKE ' %',
            fields[:place - 1] || [fields[place] || ',' || fields[place + 1]] || fields[place + 2:],
            fields[:-2]
        ) AS fields
    )
    FROM steps
    WHERE len(fields) > width AND (fields[place + 1] LIKE ' %' OR fields[-1] = '')
), recovered AS (
    SELECT file_name, line_no,
           [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS cells
    FROM steps, {{missing_tokens}}
    WHERE len(fields) = width
)
SELECT file_name, line_no, folder, cells IS NOT NULL AS recovered, cells[1] AS row_id,
       cells[place] AS address, cells[rejected.country] AS country
FROM rejected
LEFT JOIN recovered USING (file_name, line_no)
