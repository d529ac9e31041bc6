-- The customer board once all lines have arrived.
SELECT customer_id, sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM wide_lines
WHERE has_region
GROUP BY customer_id
QUALIFY revenue_rank <= 10
