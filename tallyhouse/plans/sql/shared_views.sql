-- Common table expressions that every statement of an expected result may use.
WITH typed_orders AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
              THEN try_cast(order_date AS DATE) END AS order_day,
         CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d') AND ship_date >= '0001'
              THEN try_cast(ship_date AS DATE) END AS ship_day
  FROM sales_orders
),
-- Every order, with whatever its links lead to.
wide_orders AS (
  SELECT *, left(order_day::VARCHAR, 7) AS month, ship_day - order_day AS ship_days,
         customer_name IS NOT NULL AS has_customer, region_name IS NOT NULL AS has_region
  FROM typed_orders LEFT JOIN customers USING (customer_id) LEFT JOIN regions USING (region_id)
),
-- Every line, with whatever its links lead to.
wide_lines AS (
  SELECT *, order_date IS NOT NULL AS has_order, product_name IS NOT NULL AS has_product
  FROM order_items LEFT JOIN wide_orders USING (order_id) LEFT JOIN products USING (product_id)
),
-- The dated orders of stored customers that have lines, with their revenue.
purchases AS (
  SELECT order_id, customer_id, segment, order_day, month, sum(revenue) AS revenue
  FROM wide_lines
  WHERE has_customer AND order_day IS NOT NULL
  GROUP BY ALL
)
