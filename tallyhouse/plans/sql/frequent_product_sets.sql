-- All frequent product sets, grown one product at a time from the baskets that hold them.
WITH RECURSIVE members AS (
  SELECT DISTINCT order_id, product_id
  FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), needed AS (
  SELECT greatest(5, count(DISTINCT order_id) / 1000) FROM members
), found AS (
  SELECT order_id, [product_id] AS ids
  FROM members
  QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
  UNION ALL
  SELECT order_id, list_append(ids, product_id)
  FROM found JOIN members USING (order_id)
  WHERE product_id > ids[-1]
  QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids) AS set_size, count(*) AS total_orders
FROM found
WHERE len(ids) > 1
GROUP BY ids
