-- The header fields of every folder that has a first line.
SELECT folder, arg_min(fields, file_name) AS header
FROM {{csv_line_fields}}
WHERE line_no = 1
GROUP BY folder
