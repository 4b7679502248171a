-- Every data line with its header, its verdict, and its values with missing ones as null.
SELECT * EXCLUDE (tokens), len(fields) > len(header) AS is_rejected,
       [
           if(list_contains(tokens, field), NULL, field)
           FOR field IN list_resize(fields, len(header))
       ] AS cells
FROM {{csv_line_fields}}
JOIN {{csv_headers}} USING (folder), {{missing_tokens}}
WHERE line_no <> 1 AND line_text <> ''
