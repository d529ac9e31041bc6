-- Monthly revenue by kind of buyer.
WITH numbered AS (
  SELECT *, 12 * year(order_day) + month(order_day) AS serial FROM purchases
), kinds AS (
  SELECT *,
         CASE WHEN serial = min(serial) OVER life THEN 'new'
              WHEN count(*) OVER (life RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) > 0
              THEN 'retained'
              ELSE 'reactivated' END AS buyer_type
  FROM numbered
  WINDOW life AS (PARTITION BY customer_id ORDER BY serial)
)
SELECT month, buyer_type, count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders,
       sum(revenue) AS total_revenue
FROM kinds
GROUP BY ALL
