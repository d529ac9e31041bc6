-- All buyers by rank, with cumulative revenue.
SELECT *, rank() OVER best_first AS revenue_rank,
       sum(total_revenue) OVER best_first AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, sum(revenue) AS total_revenue
      FROM wide_lines WHERE has_customer GROUP BY ALL)
WINDOW best_first AS (ORDER BY total_revenue DESC)
