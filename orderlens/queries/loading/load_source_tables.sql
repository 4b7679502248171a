WITH sources AS (
    SELECT folder, count(*) FILTER (NOT is_rejected) AS row_count,
           count(*) FILTER (is_rejected) AS rejected_count
    FROM {{csv_headers}}
    LEFT JOIN {{csv_data_lines}} USING (folder)
    GROUP BY folder
)
SELECT target_table AS table_name, if(row_count IS NULL, 'failed', 'loaded') AS status,
       row_count, rejected_count,
       CASE WHEN row_count IS NULL THEN 'No file with a header line in ' || folder END AS error
FROM load_manifest
LEFT JOIN sources USING (folder)
