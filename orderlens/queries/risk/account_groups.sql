WITH RECURSIVE marks AS (
    SELECT customer_id,
           unnest(['name ' || nullif(company_name, ''), 'phone ' || nullif(phone, '')]) AS mark
    FROM customers
    WHERE customer_id IS NOT NULL
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM marks
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN marks own ON own.customer_id = reachable.other_id
    JOIN marks theirs ON theirs.mark = own.mark
), members AS (
    SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
    FROM reachable
    GROUP BY ALL
), revenues AS (
    SELECT group_id, sum(revenue)::DOUBLE AS group_revenue
    FROM members
    JOIN order_headers USING (customer_id)
    JOIN {{priced_lines}} USING (order_id)
    GROUP BY group_id
)
SELECT members.*, group_revenue FROM members LEFT JOIN revenues USING (group_id)
