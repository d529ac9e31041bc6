-- The monthly report after both feeds, and each month's change in revenue.
WITH order_winners AS (
  FROM order_changes
  WHERE change_type = 'delete' OR (order_date IS NOT NULL AND ship_date IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), line_winners AS (
  FROM item_changes
  WHERE change_type = 'delete' OR (quantity IS NOT NULL AND revenue IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
), orders_after AS (
  SELECT order_id, order_date FROM sales_orders ANTI JOIN order_winners USING (order_id)
  UNION ALL SELECT order_id, order_date FROM order_winners WHERE change_type <> 'delete'
), lines_after AS (
  SELECT order_id, revenue FROM order_items ANTI JOIN line_winners USING (item_id)
  UNION ALL SELECT order_id, revenue FROM line_winners WHERE change_type <> 'delete'
), both_states AS (
  SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
              THEN left(try_cast(order_date AS DATE)::VARCHAR, 7) END AS month,
         order_id, revenue, NULL AS revenue_before
  FROM lines_after JOIN orders_after USING (order_id)
  UNION ALL SELECT month, NULL, NULL, revenue FROM wide_lines WHERE has_order
)
SELECT month, coalesce(sum(revenue), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       round((1000 * total_revenue)::HUGEINT // nullif(count(revenue), 0) * 0.001, 2)
         AS avg_order_value,
       total_revenue - coalesce(sum(revenue_before), 0) AS revenue_change
FROM both_states
GROUP BY month
