-- The columns of the four tables, with their types as Spark names them.
SELECT table_name, ordinal_position::BIGINT AS ordinal, column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('customers', 'order_headers', 'order_details', 'products')
