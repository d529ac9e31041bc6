-- Each category's yearly revenue change, split by cause.
WITH yearly AS (
  SELECT category, product_id, year(order_day) AS year, sum(revenue) AS revenue,
         sum(quantity) AS units
  FROM wide_lines
  WHERE has_product AND order_day IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT *, unnest((SELECT generate_series(min(year) + 1, max(year)) FROM yearly)) AS year
  FROM (SELECT DISTINCT category, product_id FROM yearly)
), compared AS (
  SELECT grid.category, grid.year, coalesce(this.revenue, 0) AS r, coalesce(this.units, 0) AS q,
         coalesce(prior.revenue, 0) AS r0, coalesce(prior.units, 0) AS q0
  FROM grid
  LEFT JOIN yearly AS this ON this.product_id = grid.product_id AND this.year = grid.year
  LEFT JOIN yearly AS prior ON prior.product_id = grid.product_id AND prior.year = grid.year - 1
), effects AS (
  SELECT category, year, sum(r - r0) AS revenue_change,
         sum(if(q > 0 AND q0 > 0, round((q - q0) * (1000 * r0)::HUGEINT // q0 * 0.001, 2), 0))
           AS volume_effect,
         sum(if(q > 0 AND q0 <= 0, r - r0, 0)) AS new_effect,
         sum(if(q <= 0 AND q0 > 0, r - r0, 0)) AS lost_effect
  FROM compared
  GROUP BY ALL
)
SELECT category, year, revenue_change, volume_effect,
       revenue_change - volume_effect - new_effect - lost_effect AS price_effect, new_effect,
       lost_effect
FROM effects
