-- The ten products with most revenue.
SELECT product_name, category, sub_category, sum(quantity)::BIGINT AS units_sold,
       sum(revenue) AS total_revenue,
       round((10000 * sum(discount))::HUGEINT // nullif(count(discount), 0) * 0.01, 1)
         AS avg_discount_pct
FROM wide_lines
WHERE has_product
GROUP BY product_id, product_name, category, sub_category
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, product_id) <= 10
