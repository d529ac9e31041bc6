-- What is given away against list price.
SELECT category, sub_category, count(*) AS line_items,
       count(*) FILTER (discount > 0) AS discounted_lines,
       sum(unit_price::DECIMAL(38, 2) * quantity) AS list_value, sum(revenue) AS total_revenue,
       list_value - total_revenue AS given_away,
       100 * given_away::DOUBLE / nullif(list_value, 0) AS given_away_pct
FROM wide_lines
WHERE has_product
GROUP BY category, sub_category
