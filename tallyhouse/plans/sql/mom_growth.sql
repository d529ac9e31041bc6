-- Growth over the previous month that had sales.
SELECT *, round((1000000 * (revenue - prev_month_revenue))::HUGEINT
                // nullif(100 * prev_month_revenue, 0)::HUGEINT * 0.01, 1) AS mom_growth_pct
FROM (
  SELECT *, lag(revenue) OVER (ORDER BY month NULLS FIRST) AS prev_month_revenue
  FROM (SELECT month, sum(revenue) AS revenue FROM wide_lines WHERE has_order GROUP BY ALL)
)
