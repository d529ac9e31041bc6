-- Revenue per month, segment, region and category after each row's latest complete change.
WITH customer_winners AS (
  FROM customer_changes WHERE change_type = 'delete' OR customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), order_winners AS (
  FROM order_changes
  WHERE change_type = 'delete' OR (order_date IS NOT NULL AND ship_date IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), item_winners AS (
  FROM item_changes WHERE change_type = 'delete' OR (quantity IS NOT NULL AND revenue IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
), current_customers AS (
  SELECT customer_id, region_id, segment, true AS has_customer
  FROM customers ANTI JOIN customer_winners USING (customer_id)
  UNION ALL
  SELECT customer_id, region_id, segment, true FROM customer_winners WHERE change_type <> 'delete'
), current_orders AS (
  SELECT order_id, customer_id, order_date
  FROM sales_orders ANTI JOIN order_winners USING (order_id)
  UNION ALL
  SELECT order_id, customer_id, order_date FROM order_winners WHERE change_type <> 'delete'
), current_items AS (
  SELECT order_id, product_id, revenue FROM order_items ANTI JOIN item_winners USING (item_id)
  UNION ALL
  SELECT order_id, product_id, revenue FROM item_winners WHERE change_type <> 'delete'
), current_lines AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                 THEN left(try_cast(order_date AS DATE)::VARCHAR, 7) END AS month
  FROM current_items
  LEFT JOIN current_orders USING (order_id)
  LEFT JOIN current_customers USING (customer_id)
  LEFT JOIN regions USING (region_id)
  LEFT JOIN products USING (product_id)
)
SELECT 'monthly_revenue' AS report, month AS label, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM current_lines WHERE order_date IS NOT NULL GROUP BY month
UNION ALL
SELECT 'segment_kpis', segment, sum(revenue), count(DISTINCT order_id)
FROM current_lines WHERE has_customer GROUP BY segment
UNION ALL
SELECT 'regional_sales', region_name, sum(revenue), count(DISTINCT order_id)
FROM current_lines WHERE region_name IS NOT NULL GROUP BY region_id, region_name
UNION ALL
SELECT 'category_revenue', category, sum(revenue), NULL
FROM current_lines WHERE category IS NOT NULL GROUP BY category
