-- How each inserted order stood 168 hours after it was placed.
WITH placed AS (
  SELECT order_id, min(changed_at) AS placed_at, placed_at + INTERVAL 168 HOUR AS deadline
  FROM order_changes
  WHERE change_type = 'insert'
  GROUP BY order_id
), closed AS (
  SELECT order_id, changed_at AS closed_at,
         if(change_type = 'delete' OR status = 'Cancelled', 'cancelled', 'shipped') AS ending
  FROM order_changes JOIN placed USING (order_id)
  WHERE changed_at BETWEEN placed_at AND deadline
    AND (change_type = 'delete' OR status IN ('Completed', 'Cancelled'))
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
)
SELECT order_id, placed_at,
       coalesce(ending,
                if(deadline < (SELECT max(changed_at) FROM order_changes), 'overdue', 'open'))
         AS outcome,
       closed_at
FROM placed LEFT JOIN closed USING (order_id)
