-- Days far off the median number of orders of the same weekday in the eight weeks before.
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
SELECT *, median(total_orders) OVER earlier AS usual_orders,
       (total_orders - usual_orders) / sqrt(usual_orders + 1) AS deviation
FROM days
WINDOW earlier AS (
  PARTITION BY region_id, isodow(order_date)
  ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 8 AND abs(deviation) > 4
