SELECT file_name, line_no, folder, len(header) AS expected_fields, len(fields) AS found_fields,
       line_text
FROM {{csv_data_lines}}
WHERE is_rejected
