SELECT folder, file_name,
       count(*) FILTER (NOT is_rejected) AS loaded_rows,
       count(*) FILTER (is_rejected) AS rejected_rows,
       sum(if(is_rejected, 0, len(cells) - list_count(cells)))::BIGINT AS missing_values
FROM {{csv_data_lines}}
GROUP BY folder, file_name
