-- Accounts connected by shared clues. Each keeps taking the lowest group id that it can see.
WITH RECURSIVE clues AS (
  SELECT customer_id, 'email:' || lower(trim(email, ' ')) AS clue
  FROM customers WHERE email LIKE '%@%'
  UNION ALL
  SELECT customer_id, region_id || ':' || lower(trim(customer_name, ' '))
  FROM customers
  WHERE region_id IS NOT NULL AND trim(customer_name, ' ') <> ''
), grouped(customer_id, group_id) USING KEY (customer_id) AS (
  SELECT customer_id, customer_id FROM customers
  UNION ALL
  SELECT clues.customer_id, min(offered)
  FROM (SELECT clue, min(group_id) AS offered
        FROM grouped JOIN clues USING (customer_id) GROUP BY clue)
  JOIN clues USING (clue)
  JOIN recurring.grouped AS held ON held.customer_id = clues.customer_id AND offered < held.group_id
  GROUP BY clues.customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(spent) OVER (PARTITION BY group_id), 0) AS group_revenue
FROM grouped
LEFT JOIN (SELECT customer_id, sum(revenue) AS spent
           FROM wide_lines GROUP BY ALL) USING (customer_id)
