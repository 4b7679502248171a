SELECT segment, count(*) OVER (PARTITION BY segment) AS segment_size, company_name, monetary,
       format('R:{} F:{} M:{}', r_score, f_score, m_score) AS rfm_code
FROM {{rfm_segments}}
