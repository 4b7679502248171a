SELECT company_name, segment, recency, a.monetary::DOUBLE AS monetary,
       log10(CASE WHEN a.monetary > 0 THEN a.monetary END) AS log10_monetary,
       format('${:,}', round(a.monetary)::BIGINT) AS label,
       a.monetary IS NOT NULL
           AND row_number() OVER (ORDER BY a.monetary DESC NULLS LAST, company_name) <= 3
           AS is_callout
FROM {{account_segments}} a
