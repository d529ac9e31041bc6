-- The top ten customers of each region and year.
SELECT *, rank() OVER (PARTITION BY region_id, year ORDER BY total_revenue DESC) AS revenue_rank,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY region_id, year), 0)
         AS region_share
FROM (
  SELECT year(order_day) AS year, region_id, customer_id, sum(revenue) AS total_revenue,
         count(DISTINCT order_id) AS total_orders
  FROM wide_lines
  WHERE has_region AND order_day IS NOT NULL
  GROUP BY ALL
)
QUALIFY revenue_rank <= 10
