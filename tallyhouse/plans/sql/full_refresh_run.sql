-- The rows of each dataset that a full refresh writes.
SELECT unnest(datasets) AS dataset, row_count
FROM (VALUES
  (['monthly_revenue', 'mom_growth', 'running_total', 'revenue_trend'],
   (SELECT count(DISTINCT [month]) FROM wide_lines WHERE has_order)),
  (['top_products'], (SELECT least(count(DISTINCT product_id), 10)
                      FROM wide_lines WHERE has_product)),
  (['product_leaderboard'],
   (SELECT least(count(DISTINCT product_id), 8) FROM wide_lines WHERE has_product)),
  (['regional_sales', 'region_leaderboard'],
   (SELECT count(DISTINCT region_id) FROM wide_lines WHERE has_region)),
  (['category_revenue', 'category_mix'], (SELECT count(DISTINCT category) FROM wide_lines)),
  (['segment_kpis'], (SELECT count(DISTINCT [segment]) FROM wide_lines WHERE has_customer)),
  (['top_customers'],
   (SELECT count(*) FROM (SELECT customer_id FROM wide_lines WHERE has_region GROUP BY customer_id
                          QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) <= 10))),
  (['kpi_summary'], 1),
  (['kpi_scorecards'], 4)
) AS sizes(datasets, row_count)
