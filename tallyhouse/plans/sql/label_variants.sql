-- Labels that differ from a more common one only in case or outer spaces.
WITH labels(table_name, column_name, spelling) AS (
  SELECT 'customers', 'segment', segment FROM customers
  UNION ALL SELECT 'products', 'category', category FROM products
  UNION ALL SELECT 'products', 'sub_category', sub_category FROM products
  UNION ALL SELECT 'sales_orders', 'status', status FROM sales_orders
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling
FROM (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
WINDOW alike AS (
  PARTITION BY table_name, column_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
