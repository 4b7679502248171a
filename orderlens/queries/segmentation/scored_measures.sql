-- Scores and segments within each `scope` of a relation `measures`, which the caller defines.
SELECT scope, company_name, recency, frequency, round(spend, 2) AS monetary,
       ntile(5) OVER (PARTITION BY scope ORDER BY recency DESC NULLS FIRST, company_name)
           AS r_score,
       ntile(5) OVER (PARTITION BY scope ORDER BY frequency, company_name) AS f_score,
       ntile(5) OVER (PARTITION BY scope ORDER BY spend NULLS LAST, company_name) AS m_score,
       CASE
           WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
           WHEN r_score <= 2 AND greatest(f_score, m_score) >= 4 THEN 'At Risk / Can''t Lose'
           WHEN least(f_score, m_score) >= 3 THEN 'Loyal Customers'
           WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
           ELSE 'Hibernating'
       END AS segment
FROM measures
