-- Each category's three leading products per quarter, and their rank a quarter before.
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY category, quarter ORDER BY total_revenue DESC)
           AS category_rank
  FROM (
    SELECT left(month, 4) || '-Q' || quarter(order_day) AS quarter, category, product_id,
           sum(revenue) AS total_revenue, 4 * year(order_day) + quarter(order_day) AS serial
    FROM wide_lines
    WHERE has_product AND order_day IS NOT NULL
    GROUP BY ALL
  )
)
SELECT this.* EXCLUDE (serial), prior.category_rank AS prev_rank
FROM ranked AS this
LEFT JOIN ranked AS prior ON prior.product_id = this.product_id AND prior.serial = this.serial - 1
WHERE this.category_rank <= 3
