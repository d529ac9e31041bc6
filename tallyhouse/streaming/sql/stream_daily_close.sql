-- Each day's inserted revenue, before and after its close at 02:00 UTC on the next day.
WITH booked AS (
  SELECT DISTINCT change_id, revenue, timezone('UTC', changed_at)::DATE AS booking_day,
         timezone('UTC', received_at) >= booking_day + INTERVAL 26 HOUR AS late
  FROM item_changes
  WHERE change_type = 'insert' AND revenue IS NOT NULL
)
SELECT booking_day, count(*) FILTER (NOT late) AS closed_lines,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS closed_revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(revenue) FILTER (late), 0) AS late_revenue
FROM booked
GROUP BY booking_day
