-- Customers ranked tenth or better by revenue.
SELECT customer_id, customer_name, segment, region_name, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM wide_lines
WHERE has_region
GROUP BY customer_id, customer_name, segment, region_name
QUALIFY revenue_rank <= 10
