SELECT customer_id, nullif(company_name, '') AS company_name, nullif(address, '') AS address,
       nullif(country, '') AS country
FROM customers
