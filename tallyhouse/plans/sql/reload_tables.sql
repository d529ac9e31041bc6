-- Control figures of the five tables.
SELECT 'regions' AS table_name, count(*) AS row_count, min(region_id) AS min_id,
       max(region_id) AS max_id, count(*) - count(region_name) AS null_cells,
       NULL::DECIMAL(38, 2) AS amount
FROM regions
UNION ALL
SELECT 'customers', count(*), min(customer_id), max(customer_id),
       3 * count(*) - count(email) - count(region_id) - count(segment), NULL
FROM customers
UNION ALL
SELECT 'products', count(*), min(product_id), max(product_id), 0, coalesce(sum(unit_price), 0)
FROM products
UNION ALL
SELECT 'sales_orders', count(*), min(order_id), max(order_id),
       2 * count(*) - count(customer_id) - count(status), NULL
FROM sales_orders
UNION ALL
SELECT 'order_items', count(*), min(item_id), max(item_id),
       3 * count(*) - count(order_id) - count(product_id) - count(discount),
       coalesce(sum(revenue), 0)
FROM order_items
