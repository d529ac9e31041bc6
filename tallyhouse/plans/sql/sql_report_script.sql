-- The rows of each of the twelve reports.
SELECT unnest(reports) AS report, row_count
FROM (VALUES
  (['monthly_revenue', 'mom_growth', 'running_total'],
   (SELECT count(DISTINCT [month]) FROM wide_lines WHERE has_order)),
  (['quarterly_revenue'],
   (SELECT count(DISTINCT [year(order_day), quarter(order_day)]) FROM wide_lines WHERE has_order)),
  (['top_products'], (SELECT least(count(DISTINCT product_id), 10)
                      FROM wide_lines WHERE has_product)),
  (['category_revenue'], (SELECT count(DISTINCT category) FROM wide_lines)),
  (['segment_kpis'], (SELECT count(DISTINCT [segment]) FROM wide_lines WHERE has_customer)),
  (['regional_sales'], (SELECT count(DISTINCT region_id) FROM wide_lines WHERE has_region)),
  (['region_product_rank'],
   (SELECT count(DISTINCT [region_id, product_id])
    FROM wide_lines WHERE has_region AND has_product)),
  (['top_customers'],
   (SELECT count(*) FROM (SELECT customer_id FROM wide_lines WHERE has_region GROUP BY customer_id
                          QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) <= 10))),
  (['discount_impact'],
   (SELECT count(DISTINCT [rate = 0, rate <= 0.10, rate <= 0.20])
    FROM (SELECT coalesce(discount, 1) AS rate FROM order_items))),
  (['shipping_days_by_region'],
   (SELECT count(DISTINCT region_id) FROM wide_orders WHERE has_region))
) AS sizes(reports, row_count)
