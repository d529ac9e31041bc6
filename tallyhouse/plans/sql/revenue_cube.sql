-- All drill-downs by year, region, segment and category.
SELECT grouping(year, region_id, segment, category) AS rolled_up, year, region_id, segment,
       category,
       sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, left(month, 4) AS year FROM wide_lines WHERE has_region AND has_product)
GROUP BY CUBE (year, region_id, segment, category)
HAVING count(*) > 0
