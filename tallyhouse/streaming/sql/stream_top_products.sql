-- The product board after each line's latest complete change.
WITH winners AS (
  FROM item_changes
  WHERE change_type = 'delete' OR (quantity IS NOT NULL AND revenue IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
), lines_after AS (
  SELECT product_id, quantity, revenue FROM order_items ANTI JOIN winners USING (item_id)
  UNION ALL SELECT product_id, quantity, revenue FROM winners WHERE change_type <> 'delete'
)
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, product_id) AS position, product_id,
       product_name, sum(quantity)::BIGINT AS units_sold, sum(revenue) AS total_revenue
FROM lines_after JOIN products USING (product_id)
GROUP BY product_id, product_name
QUALIFY position <= 10
