-- Recency, frequency and revenue scores.
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS m_score
FROM (
  SELECT customer_id, (SELECT max(order_day) FROM purchases) - max(order_day) AS recency_days,
         count(*) AS total_orders, sum(revenue) AS total_revenue
  FROM purchases
  GROUP BY customer_id
)
