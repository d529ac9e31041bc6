-- Repeated, incomplete and late changes per feed and day.
WITH deliveries AS (
  SELECT 'customer_changes' AS feed, *, customer_name IS NULL AS lacking FROM customer_changes
  UNION ALL BY NAME
  SELECT 'order_changes' AS feed, *, order_date || ship_date IS NULL AS lacking FROM order_changes
  UNION ALL BY NAME
  SELECT 'item_changes' AS feed, *, quantity IS NULL OR revenue IS NULL AS lacking FROM item_changes
), timed AS (
  SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 3.6e9 AS hours FROM deliveries
)
SELECT feed, timezone('UTC', changed_at)::DATE AS change_day, count(DISTINCT change_id) AS changes,
       count(*) - changes AS redeliveries,
       count(DISTINCT change_id) FILTER (lacking AND change_type <> 'delete') AS incomplete,
       count(DISTINCT change_id) FILTER (hours > 1) AS over_an_hour_late,
       count(DISTINCT change_id) FILTER (hours > 24) AS over_a_day_late,
       max(hours) AS longest_delay_hours
FROM timed
GROUP BY feed, change_day
