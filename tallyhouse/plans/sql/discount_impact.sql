-- Lines, revenue and mean revenue per unit in each discount band. per_unit counts in 1e-8 dollars.
SELECT discount_band, count(*) AS line_items, sum(revenue) AS total_revenue,
       round(sum(per_unit) // nullif(100000 * count(per_unit), 0) * 0.001, 2)
         AS avg_revenue_per_unit
FROM (
  SELECT revenue,
         round((100 * revenue::DECIMAL(38, 2))::HUGEINT * 10000000 // nullif(quantity, 0) * 0.1)
           ::HUGEINT AS per_unit,
         -- The bands and their inclusive upper edges.
         CASE WHEN discount = 0 THEN 'No Discount'
              WHEN discount <= 0.10 THEN '1–10%'
              WHEN discount <= 0.20 THEN '11–20%'
              ELSE '20%+' END AS discount_band
  FROM order_items
)
GROUP BY discount_band
