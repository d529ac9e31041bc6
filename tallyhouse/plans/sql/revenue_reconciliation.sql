-- All lines by their first broken link, and by whether their product is stored.
WITH paths AS (
  SELECT CASE WHEN NOT has_order THEN 'no_order' WHEN NOT has_customer THEN 'no_customer'
              WHEN NOT has_region THEN 'no_region' ELSE 'complete' END AS order_path,
         has_product, revenue
  FROM wide_lines
  UNION ALL
  SELECT path, unnest([true, false]), NULL
  FROM unnest(['no_order', 'no_customer', 'no_region', 'complete']) AS every_path(path)
)
SELECT order_path, has_product, count(revenue) AS line_items,
       coalesce(sum(revenue), 0) AS total_revenue
FROM paths
GROUP BY ALL
