WITH blocks AS (
    SELECT segment,
           ['## Segment: ' || heading,
            '| Company Name | Lifetime Spend | RFM Score |',
            '| :--- | :--- | :--- |']
           || list(format('| {} | {} | {} |', name, spend, rfm_code) ORDER BY place)
           || [''] AS lines
    FROM {{roster_entries}}
    GROUP BY segment, heading
), document AS (
    SELECT list_concat(
               ['# Active Customer Roster Report', ''], flatten(list(lines ORDER BY segment))
           ) AS lines
    FROM blocks
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM document
