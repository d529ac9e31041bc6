-- Monthly revenue per category against the year before.
WITH months AS (
  SELECT category, month, year(order_day) AS year, sum(revenue) AS revenue
  FROM wide_lines
  WHERE has_product AND order_day IS NOT NULL
  GROUP BY ALL
)
SELECT this.category, this.month, this.revenue, prior.revenue AS prior_year_revenue,
       100 * (this.revenue - prior.revenue)::DOUBLE / nullif(prior.revenue, 0) AS yoy_growth_pct,
       sum(this.revenue) OVER (PARTITION BY this.category, this.year ORDER BY this.month)
         AS ytd_revenue
FROM months AS this
LEFT JOIN months AS prior
  ON prior.category = this.category AND prior.year = this.year - 1
     AND right(prior.month, 2) = right(this.month, 2)
