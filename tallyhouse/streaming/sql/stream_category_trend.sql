-- Inserted lines per category in 24-hour windows that start every 6 hours.
WITH windowed AS (
  SELECT *, time_bucket(INTERVAL 6 HOUR, changed_at, 'UTC') - to_hours(unnest([0, 6, 12, 18]))
              AS window_start
  FROM (SELECT DISTINCT * FROM item_changes)
  WHERE change_type = 'insert' AND quantity IS NOT NULL AND revenue IS NOT NULL
)
SELECT window_start, category, count(*) AS line_items, sum(quantity)::BIGINT AS units_sold,
       sum(revenue) AS total_revenue
FROM windowed JOIN products USING (product_id)
GROUP BY ALL
