SELECT own.*, other.table_name AS joins_to, own.data_type = other.data_type AS types_match
FROM {{table_columns}} own
LEFT JOIN {{table_columns}} other
       ON own.column_name = other.column_name
      AND own.table_name <> other.table_name
      AND own.column_name IN ('customer_id', 'order_id', 'product_id')
