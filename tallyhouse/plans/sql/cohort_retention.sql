-- Activity of each first-purchase cohort in later months.
WITH aged AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
         date_diff('month', min(order_day) OVER (PARTITION BY customer_id), order_day)
           AS months_since
  FROM purchases
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(revenue) AS revenue
FROM aged JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
