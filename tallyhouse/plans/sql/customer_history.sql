-- Versions of each customer's region and segment.
WITH events AS (
  SELECT customer_id, changed_at, change_type <> 'delete' AS is_open, region_id, segment
  FROM customer_changes
  WHERE change_type = 'delete' OR customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
  UNION ALL
  SELECT customer_id, NULL, true, region_id, segment FROM customers
), turns AS (
  FROM events
  WINDOW life AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
  QUALIFY NOT (is_open AND lag(is_open, 1, false) OVER life
               AND region_id IS NOT DISTINCT FROM lag(region_id) OVER life
               AND segment IS NOT DISTINCT FROM lag(segment) OVER life)
)
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to,
       region_id, segment
FROM turns
QUALIFY is_open
