-- Customers after each one's latest complete change.
WITH winners AS (
  FROM customer_changes
  WHERE change_type = 'delete' OR customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
FROM customers ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, email, region_id, segment
FROM winners WHERE change_type <> 'delete'
