-- Daily revenue per region without gaps, with trailing totals.
WITH sold AS (
  SELECT region_id, order_day, order_id, revenue FROM wide_lines WHERE has_region
), calendar AS (
  SELECT region_id,
         unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM sold))
           ::DATE AS order_day
  FROM regions
), days AS (
  SELECT region_id, order_day AS order_date, coalesce(sum(revenue), 0) AS revenue,
         count(DISTINCT order_id) AS total_orders
  FROM calendar LEFT JOIN sold USING (region_id, order_day)
  GROUP BY ALL
)
SELECT *, sum(revenue) OVER (series ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (series ROWS 27 PRECEDING) AS revenue_28d
FROM days
WINDOW series AS (PARTITION BY region_id ORDER BY order_date)
