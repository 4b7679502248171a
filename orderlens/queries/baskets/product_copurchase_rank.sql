WITH RECURSIVE links AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS share,
           count(DISTINCT product_a) OVER () AS products
    FROM {{product_links}}
), scores (iteration, product_id, neighbours, score) AS (
    SELECT 0, product_a, count(*), 1 / products FROM links GROUP BY product_a, products
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15 / products + 0.85 * sum(score * share)
    FROM scores
    JOIN links ON product_a = product_id
    WHERE iteration < 10
    GROUP BY iteration, product_b, products
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 10
