-- The rows with a dangling link, and the rows that depend on them.
WITH lost_customers AS (
  SELECT customer_id FROM customers ANTI JOIN regions USING (region_id) WHERE region_id IS NOT NULL
), lost_orders AS (
  SELECT order_id,
         CASE WHEN customer_id IS NOT NULL AND NOT has_customer THEN 'unknown_customer'
              WHEN customer_id IN (FROM lost_customers) THEN 'parent_set_aside' END AS reason
  FROM wide_orders
), lost_lines AS (
  SELECT item_id,
         CASE WHEN order_id IS NOT NULL AND NOT has_order THEN 'unknown_order'
              WHEN product_id IS NOT NULL AND NOT has_product THEN 'unknown_product'
              WHEN order_id IN (SELECT order_id FROM lost_orders WHERE reason IS NOT NULL)
              THEN 'parent_set_aside' END AS reason
  FROM wide_lines
)
SELECT 'customers' AS table_name, customer_id AS row_id, 'unknown_region' AS reason
FROM lost_customers
UNION ALL SELECT 'sales_orders', * FROM lost_orders WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', * FROM lost_lines WHERE reason IS NOT NULL
