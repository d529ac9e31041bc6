-- Products found together in at least three baskets.
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
  FROM (SELECT DISTINCT order_id, product_id FROM order_items)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       orders_together / a.baskets AS confidence_a_to_b,
       orders_together / b.baskets AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets)
         AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
