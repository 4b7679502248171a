SELECT company_name, recency, frequency, round(spend, 2)::DOUBLE AS monetary
FROM {{account_measures}}
