-- Revenue accumulated month by month.
SELECT month, sum(revenue) AS monthly_revenue,
       sum(monthly_revenue) OVER (ORDER BY month NULLS FIRST) AS running_total
FROM wide_lines
WHERE has_order
GROUP BY month
