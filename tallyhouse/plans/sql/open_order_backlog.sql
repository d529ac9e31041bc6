-- The open orders of each region and day.
WITH open_days AS (
  SELECT region_id, order_day,
         unnest(range(order_day, ship_day, INTERVAL 1 DAY))::DATE AS backlog_date,
         (SELECT coalesce(sum(revenue), 0) FROM order_items WHERE order_id = wide_orders.order_id)
           AS revenue
  FROM wide_orders
  WHERE has_region AND ship_days > 0
)
SELECT region_id, backlog_date, count(*) AS open_orders, sum(revenue) AS open_revenue,
       backlog_date - min(order_day) AS oldest_days
FROM open_days
GROUP BY region_id, backlog_date
