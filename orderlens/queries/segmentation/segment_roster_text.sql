WITH blocks AS (
    SELECT segment,
           [repeat('-', 60), '📦 SEGMENT: ' || heading, repeat('-', 60)]
           || list(
               '• ' || name || repeat(' ', 40 - length(name))
                   || ' | Spend: ' || spend || ' | (' || rfm_code || ')'
               ORDER BY place
           ) AS lines
    FROM {{roster_entries}}
    GROUP BY segment, heading
)
SELECT segment, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM blocks
