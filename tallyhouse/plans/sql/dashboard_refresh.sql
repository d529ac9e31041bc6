-- Every item that the five panels plot.
WITH totals AS (
  SELECT coalesce(sum(revenue), 0) AS total, count(DISTINCT order_id) AS orders
  FROM wide_lines WHERE has_order
), by_region AS (
  SELECT region_id, region_name, sum(revenue) AS amount
  FROM wide_lines WHERE has_region GROUP BY ALL
), leader AS (
  FROM by_region ORDER BY amount DESC, region_id LIMIT 1
)
SELECT 'trend' AS panel, row_number() OVER (ORDER BY month NULLS FIRST) AS position, month AS label,
       sum(revenue) AS amount
FROM wide_lines WHERE has_order GROUP BY month
UNION ALL
SELECT 'categories', row_number() OVER (ORDER BY sum(revenue) DESC, category), category,
       sum(revenue)
FROM wide_lines WHERE has_product GROUP BY category
UNION ALL
SELECT 'products', row_number() OVER (ORDER BY sum(revenue) DESC, product_id) AS position,
       if(length(product_name) > 28, left(product_name, 28) || '…', product_name), sum(revenue)
FROM wide_lines WHERE has_product GROUP BY product_id, product_name QUALIFY position <= 8
UNION ALL
SELECT 'regions', row_number() OVER (ORDER BY amount, region_id), region_name, amount FROM by_region
UNION ALL
SELECT 'cards', unnest([1, 2, 3, 4]),
       unnest(['Total Revenue', 'Total Orders', 'Avg Order Value',
               (SELECT region_name FROM leader)]),
       unnest([total, orders, round((1000 * total)::HUGEINT // nullif(orders, 0) * 0.001, 2),
               (SELECT amount FROM leader)])
FROM totals
