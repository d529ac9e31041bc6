-- The four headline cards. Whole dollars take a half to the even side.
WITH figures AS (
  SELECT coalesce(sum(revenue), 0) AS total, count(DISTINCT order_id) AS orders,
         if(abs(total) % 2 = 0.5, trunc(total), round(total))::HUGEINT AS dollars,
         round((1000 * total)::HUGEINT // nullif(orders, 0) * 0.001, 2) AS mean
  FROM wide_lines
  WHERE has_order
)
SELECT unnest([1, 2, 3, 4])::BIGINT AS position,
       unnest(['Total Revenue', 'Total Orders', 'Avg Order Value', 'Top Region']) AS label,
       unnest([
         format('${:,}', dollars),
         format('{:,}', orders),
         if(mean < 0, '$-', '$') || format('{:,}', trunc(abs(mean))::HUGEINT)
           || right(mean::VARCHAR, 3),
         (SELECT region_name FROM wide_lines WHERE has_region GROUP BY region_id, region_name
          ORDER BY sum(revenue) DESC, region_id LIMIT 1)
       ]) AS value
FROM figures
