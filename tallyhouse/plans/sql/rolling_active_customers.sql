-- Distinct buyers in the trailing 30, 90 and 365 days.
WITH visits AS (
  SELECT DISTINCT customer_id, order_day FROM wide_orders WHERE has_customer
), calendar AS (
  SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
           AS report_date
  FROM visits
)
SELECT report_date,
       count(DISTINCT customer_id) FILTER (order_day > report_date - 30) AS active_30d,
       count(DISTINCT customer_id) FILTER (order_day > report_date - 90) AS active_90d,
       count(DISTINCT customer_id) AS active_365d
FROM calendar LEFT JOIN visits ON order_day BETWEEN report_date - 364 AND report_date
GROUP BY report_date
