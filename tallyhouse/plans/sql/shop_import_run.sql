-- Monthly revenue of the stored and the accepted raw lines together, and the part of the latter.
WITH added_orders AS (
  FROM (${load_orders_json}) AS parsed ANTI JOIN sales_orders USING (order_id)
  WHERE outcome = 'loaded'
), added_lines AS (
  FROM (${load_items_csv}) AS parsed
  ANTI JOIN order_items USING (item_id) SEMI JOIN added_orders USING (order_id)
  WHERE outcome = 'loaded'
), all_orders AS (
  SELECT order_id, order_day FROM typed_orders
  UNION ALL
  SELECT order_id, order_date FROM added_orders
), all_lines AS (
  SELECT order_id, revenue, false AS imported FROM order_items
  UNION ALL
  SELECT order_id, revenue, true FROM added_lines
)
SELECT left(order_day::VARCHAR, 7) AS month, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(*) FILTER (imported) AS imported_lines,
       coalesce(sum(revenue) FILTER (imported), 0)::DECIMAL(38, 2) AS imported_revenue
FROM all_lines JOIN all_orders USING (order_id)
GROUP BY month
