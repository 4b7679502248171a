SELECT segment, count(*) AS customers,
       row_number() OVER (ORDER BY count(*) DESC, segment) AS position
FROM {{account_segments}}
GROUP BY segment
