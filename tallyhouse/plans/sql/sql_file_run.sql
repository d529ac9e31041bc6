-- Revenue per week, shipping days per weekday, and revenue per sub-category.
SELECT 1::BIGINT AS statement_no, left(month, 5) || strftime(order_day, '%W') AS label,
       sum(revenue) AS amount
FROM wide_lines WHERE has_order GROUP BY ALL
UNION ALL
SELECT 2, dayofweek(order_day)::VARCHAR AS label, sum(ship_days)::DECIMAL(38, 2)
FROM wide_orders GROUP BY label
UNION ALL
SELECT 3, category || '; ' || sub_category AS label, sum(revenue)
FROM wide_lines WHERE has_product GROUP BY label
