-- Violations of every key, required column and link.
WITH counted AS (
  SELECT 'regions' AS table_name, unnest(['region_id', 'region_name']) AS column_name,
         unnest(['primary_key', 'not_null']) AS kind,
         count(*) - unnest([count(DISTINCT region_id), count(region_name)]) AS violations
  FROM regions
  UNION ALL
  SELECT 'customers', unnest(['customer_id', 'customer_name']), unnest(['primary_key', 'not_null']),
         count(*) - unnest([count(DISTINCT customer_id), count(customer_name)])
  FROM customers
  UNION ALL
  SELECT 'products',
         unnest(['product_id', 'product_name', 'category', 'sub_category', 'unit_price']),
         unnest(['primary_key', 'not_null', 'not_null', 'not_null', 'not_null']),
         count(*) - unnest([count(DISTINCT product_id), count(product_name), count(category),
                            count(sub_category), count(unit_price)])
  FROM products
  UNION ALL
  SELECT 'sales_orders', unnest(['order_id', 'order_date', 'ship_date']),
         unnest(['primary_key', 'not_null', 'not_null']),
         count(*) - unnest([count(DISTINCT order_id), count(order_day), count(ship_day)])
  FROM typed_orders
  UNION ALL
  SELECT 'order_items', unnest(['item_id', 'quantity', 'revenue']),
         unnest(['primary_key', 'not_null', 'not_null']),
         count(*) - unnest([count(DISTINCT item_id), count(quantity), count(revenue)])
  FROM order_items
)
FROM counted
UNION ALL
SELECT 'customers', 'region_id', 'foreign_key', count(region_id)
FROM customers ANTI JOIN regions USING (region_id)
UNION ALL
SELECT 'sales_orders', 'customer_id', 'foreign_key', count(customer_id)
FROM sales_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'foreign_key', count(order_id)
FROM order_items ANTI JOIN sales_orders USING (order_id)
UNION ALL
SELECT 'order_items', 'product_id', 'foreign_key', count(product_id)
FROM order_items ANTI JOIN products USING (product_id)
