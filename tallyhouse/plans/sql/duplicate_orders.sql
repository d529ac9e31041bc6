-- Orders with the customer, date text and lines of an order with a lower id.
SELECT order_id, min(order_id) OVER (PARTITION BY customer_id, order_date, content)
         AS original_order_id,
       line_items, revenue
FROM (
  SELECT order_id, customer_id, order_date, count(*) AS line_items, sum(revenue) AS revenue,
         list_sort(list((product_id, quantity, discount, revenue)::VARCHAR)) AS content
  FROM wide_lines
  WHERE customer_id IS NOT NULL
  GROUP BY ALL
)
QUALIFY order_id > original_order_id
