-- Inserted lines by the hour and region of the earliest order insert within an hour of them.
WITH matched AS (
  SELECT line.revenue, header.changed_at, header.customer_id
  FROM (SELECT DISTINCT * FROM item_changes) AS line
  JOIN (SELECT DISTINCT * FROM order_changes) AS header USING (order_id)
  WHERE line.change_type = 'insert' AND header.change_type = 'insert' AND line.revenue IS NOT NULL
    AND abs(epoch_us(header.changed_at) - epoch_us(line.changed_at)) <= 3600000000
  QUALIFY row_number() OVER (PARTITION BY line.change_id
                             ORDER BY header.changed_at, header.change_id) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, changed_at, 'UTC') AS hour_start, region_id,
       count(*) AS line_items, sum(revenue) AS total_revenue
FROM matched LEFT JOIN customers USING (customer_id)
GROUP BY ALL
