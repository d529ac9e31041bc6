-- Regional sales by where the customer was when the order's day began.
WITH moves AS (
  FROM customer_changes
  WHERE change_type = 'delete' OR customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), placed AS (
  SELECT order_id, sale.customer_id,
         CASE WHEN change_id IS NULL THEN sale.region_id
              WHEN change_type <> 'delete' THEN moves.region_id END AS region_id
  FROM wide_orders AS sale
  ASOF LEFT JOIN moves
    ON moves.customer_id = sale.customer_id AND epoch_us(order_day) > epoch_us(changed_at)
  WHERE order_day IS NOT NULL
)
SELECT region_id, region_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(revenue) AS total_revenue
FROM placed JOIN regions USING (region_id) JOIN order_items USING (order_id)
GROUP BY ALL
