-- Monthly revenue with its trailing three-month mean.
SELECT *, round((1000 * sum(total_revenue) OVER recent)::HUGEINT // count(*) OVER recent * 0.001, 2)
            AS rolling_avg
FROM (SELECT month, sum(revenue) AS total_revenue FROM wide_lines WHERE has_order GROUP BY ALL)
WINDOW recent AS (ORDER BY month NULLS FIRST ROWS 2 PRECEDING)
