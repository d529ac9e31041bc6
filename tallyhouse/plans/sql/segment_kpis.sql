-- Orders, buyers, revenue and revenue per order for each segment.
SELECT segment, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(revenue) AS total_revenue,
       round((1000 * total_revenue)::HUGEINT // total_orders * 0.001, 2) AS avg_order_value
FROM wide_lines
WHERE has_customer
GROUP BY segment
