-- Orders after each one's latest complete change.
WITH winners AS (
  FROM order_changes
  WHERE change_type = 'delete' OR (order_date IS NOT NULL AND ship_date IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
FROM sales_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, ship_date, status
FROM winners WHERE change_type <> 'delete'
