SELECT trim(regexp_replace(lower(nfc_normalize(company_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
           AS normal_name,
       count(DISTINCT company_name) AS spellings,
       count(DISTINCT customer_id) AS customer_ids,
       min(customer_id) AS first_customer_id
FROM customers
WHERE normal_name <> ''
GROUP BY normal_name
HAVING spellings > 1 OR customer_ids > 1
