-- Every product sold in each region, ranked by revenue.
SELECT region_name, product_name, category, sum(revenue) AS total_revenue,
       rank() OVER (PARTITION BY region_id ORDER BY total_revenue DESC) AS region_rank
FROM wide_lines
WHERE has_region AND has_product
GROUP BY region_id, region_name, product_id, product_name, category
