-- The least-squares line of quantity on discount, per category.
SELECT category, count(*) AS line_items,
       if(min(discount) < max(discount), regr_intercept(quantity, discount), NULL) AS intercept,
       if(min(discount) < max(discount), regr_slope(quantity, discount), NULL) AS slope,
       if(min(discount) < max(discount) AND min(quantity) < max(quantity),
          regr_r2(quantity, discount), NULL) AS r_squared
FROM wide_lines
WHERE has_product AND discount IS NOT NULL AND quantity > 0
GROUP BY category
