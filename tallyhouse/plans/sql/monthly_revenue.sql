-- Revenue, orders and mean line value per month. Integer division keeps the rounding exact.
SELECT month, sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       round((1000 * total_revenue)::HUGEINT // count(*) * 0.001, 2) AS avg_order_value
FROM wide_lines
WHERE has_order
GROUP BY month
