-- Revenue and orders per calendar quarter.
SELECT left(month, 4) AS year, 'Q' || coalesce(quarter(order_day), 4) AS quarter,
       sum(revenue) AS quarterly_revenue, count(DISTINCT order_id) AS total_orders
FROM wide_lines
WHERE has_order
GROUP BY ALL
