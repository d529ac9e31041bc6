-- The rows and the revenue of each exported report.
WITH report_rows AS (
  SELECT unnest(['monthly_revenue', 'mom_growth', 'running_total']) AS report,
         sum(revenue) AS amount
  FROM wide_lines WHERE has_order GROUP BY month
  UNION ALL
  SELECT 'category_revenue', sum(revenue) FROM wide_lines WHERE has_product GROUP BY category
  UNION ALL
  SELECT 'top_products', sum(revenue) FROM wide_lines WHERE has_product GROUP BY product_id
  QUALIFY row_number() OVER (ORDER BY sum(revenue) DESC) <= 10
  UNION ALL
  SELECT 'segment_kpis', sum(revenue) FROM wide_lines WHERE has_customer GROUP BY segment
  UNION ALL
  SELECT 'regional_sales', sum(revenue) FROM wide_lines WHERE has_region GROUP BY region_id
  UNION ALL
  SELECT 'top_customers', sum(revenue) FROM wide_lines WHERE has_region GROUP BY customer_id
  QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) <= 10
)
SELECT report, count(amount) AS row_count, coalesce(sum(amount), 0) AS revenue_sum
FROM unnest(['monthly_revenue', 'mom_growth', 'running_total', 'category_revenue', 'top_products',
             'segment_kpis', 'regional_sales', 'top_customers']) AS exported(report)
LEFT JOIN report_rows USING (report)
GROUP BY report
