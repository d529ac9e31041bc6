-- The example statement: each month's revenue by order status.
SELECT month, status, count(DISTINCT order_id) AS orders, sum(wide_lines.revenue) AS revenue,
       round((1000000 * sum(wide_lines.revenue))::HUGEINT
             // nullif(100 * sum(sum(wide_lines.revenue)) OVER (PARTITION BY month), 0)::HUGEINT
             * 0.01, 1) AS month_share_pct
FROM wide_lines
WHERE has_order
GROUP BY month, status
