-- Each category's labelled slice of revenue.
SELECT category, sum(revenue) AS total_revenue,
       round((1000000 * total_revenue)::HUGEINT
             // nullif(100 * sum(total_revenue) OVER (), 0)::HUGEINT * 0.01, 1) AS share_pct,
       share_pct || '%' AS share_label
FROM wide_lines
WHERE has_product
GROUP BY category
