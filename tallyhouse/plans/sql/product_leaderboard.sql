-- The eight best products with their labels. Whole dollars take a half to the even side.
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, product_id) AS position,
       if(length(product_name) > 28, left(product_name, 28) || '…', product_name) AS product_label,
       category, if(category IN ('Technology', 'Furniture'), category, 'Other') AS series,
       sum(revenue) AS total_revenue,
       format('${:,}', if(abs(total_revenue) % 2 = 0.5, trunc(total_revenue), round(total_revenue))
                         ::HUGEINT) AS revenue_label
FROM wide_lines
WHERE has_product
GROUP BY product_id, product_name, category
QUALIFY position <= 8
