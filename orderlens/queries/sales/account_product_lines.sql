-- The plain join of all four tables.
SELECT l.*, p.product_name, p.category_id
FROM {{account_lines}} l
JOIN products p USING (product_id)
