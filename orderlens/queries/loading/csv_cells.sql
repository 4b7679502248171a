-- One row per kept line and header field, with the value read as each type that fits it.
SELECT *,
       CASE WHEN value SIMILAR TO '[+-]?\d+' THEN try_cast(value AS BIGINT) END AS whole,
       value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS is_number,
       CASE WHEN is_number THEN try_cast(value AS DECIMAL(14, 4)) END AS amount,
       CASE WHEN value SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'
            THEN try_cast(value AS TIMESTAMP) END AS moment
FROM (
    SELECT folder, file_name, line_no, generate_subscripts(header, 1) AS ordinal,
           unnest(header) AS column_name, unnest(cells) AS value
    FROM {{csv_data_lines}}
    WHERE NOT is_rejected
)
