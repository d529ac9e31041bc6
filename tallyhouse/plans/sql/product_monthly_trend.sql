-- Growth, running total and trailing mean of every product's monthly revenue.
SELECT *,
       100 * (revenue - lag(revenue) OVER life)::DOUBLE / nullif(lag(revenue) OVER life, 0)
         AS growth_pct,
       sum(revenue) OVER life AS running_total,
       (avg(revenue) OVER (life ROWS 2 PRECEDING))::DOUBLE AS rolling_avg
FROM (
  SELECT product_id, month, sum(revenue) AS revenue
  FROM wide_lines
  WHERE has_product AND order_day IS NOT NULL
  GROUP BY ALL
)
WINDOW life AS (PARTITION BY product_id ORDER BY month)
