-- Revenue, units and share of revenue per category.
SELECT category, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS units_sold,
       round((1000000 * total_revenue)::HUGEINT
             // nullif(100 * sum(total_revenue) OVER (), 0)::HUGEINT * 0.01, 1) AS revenue_share_pct
FROM wide_lines
WHERE has_product
GROUP BY category
