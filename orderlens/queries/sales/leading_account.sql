-- The named account with the highest known spend.
SELECT *
FROM {{account_spend}}
WHERE company_name IS NOT NULL AND total_spent IS NOT NULL
ORDER BY total_spent DESC, company_name
LIMIT 1
