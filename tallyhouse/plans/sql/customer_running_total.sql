-- Each customer's orders in sequence.
SELECT order_id, customer_id, order_day AS order_date, revenue AS order_revenue,
       row_number() OVER life AS order_number, sum(revenue) OVER life AS running_total,
       order_day - lag(order_day) OVER life AS days_since_previous
FROM purchases
WINDOW life AS (PARTITION BY customer_id ORDER BY order_day, order_id)
