-- Regions by rising revenue with their labels. Thousands take a half to the even side.
SELECT row_number() OVER (ORDER BY total_revenue, region_id) AS position, region_name,
       total_revenue,
       format('${}K', if(abs(thousands) % 2 = 0.5, trunc(thousands), round(thousands))::HUGEINT)
         AS revenue_label,
       round((1000000 * total_revenue)::HUGEINT
             // nullif(100 * sum(total_revenue) OVER (), 0)::HUGEINT * 0.01, 1) || '%'
               AS share_label
FROM (
  SELECT region_id, region_name, sum(revenue) AS total_revenue, total_revenue * 0.001 AS thousands
  FROM wide_lines
  WHERE has_region
  GROUP BY region_id, region_name
)
