-- Orders, buyers, revenue and share of revenue per region.
SELECT region_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(revenue) AS total_revenue,
       round((1000000 * total_revenue)::HUGEINT
             // nullif(100 * sum(total_revenue) OVER (), 0)::HUGEINT * 0.01, 1) AS revenue_share_pct
FROM wide_lines
WHERE has_region
GROUP BY region_id, region_name
