-- The headline figures.
SELECT coalesce(sum(revenue), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       round((1000 * total_revenue)::HUGEINT // nullif(total_orders, 0) * 0.001, 2)
         AS avg_order_value,
       (SELECT region_name FROM wide_lines WHERE has_region GROUP BY region_id, region_name
        ORDER BY sum(revenue) DESC, region_id LIMIT 1) AS top_region,
       (SELECT category FROM wide_lines WHERE has_product GROUP BY category
        ORDER BY sum(revenue) DESC, category LIMIT 1) AS top_category
FROM wide_lines
WHERE has_order
