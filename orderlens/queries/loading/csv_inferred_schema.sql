WITH header_fields AS (
    SELECT folder, generate_subscripts(header, 1) AS ordinal, unnest(header) AS column_name
    FROM {{csv_headers}}
)
SELECT folder, ordinal, column_name,
       CASE
           WHEN count(value) > 0 AND count(whole) = count(value) THEN 'bigint'
           WHEN count(*) FILTER (is_number) = count(value) THEN 'double'
           ELSE 'string'
       END AS data_type,
       count(value) AS value_count,
       count(line_no) - count(value) AS missing_count
FROM header_fields
LEFT JOIN {{csv_cells}} USING (folder, ordinal, column_name)
GROUP BY folder, ordinal, column_name
