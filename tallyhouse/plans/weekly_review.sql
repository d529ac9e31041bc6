-- An analyst's file in the SQLite style; every statement gives a label and an amount.

-- Revenue per week. Week 01 starts on the year's first Monday; earlier days are week 00.
WITH daily AS (
  SELECT order_date, SUM(revenue) AS revenue
  FROM orders JOIN order_items USING (order_id)
  GROUP BY order_date
)
SELECT strftime('%Y-%W', order_date) AS label, SUM(revenue) AS amount
FROM daily
GROUP BY label
ORDER BY label;

-- Days spent waiting for shipment, per weekday of ordering; 0 is Sunday.
WITH daily AS (
  SELECT order_date, SUM(julianday(ship_date) - julianday(order_date)) AS days
  FROM orders
  GROUP BY order_date
)
SELECT strftime('%w', order_date) AS label, SUM(days) AS amount
FROM daily
GROUP BY label
ORDER BY label;

-- Revenue per sub-category.
WITH sold AS (SELECT product_id, SUM(revenue) AS revenue FROM order_items GROUP BY product_id)
SELECT category || '; ' || sub_category AS label, SUM(revenue) AS amount
FROM sold JOIN products USING (product_id)
GROUP BY label
ORDER BY label;
