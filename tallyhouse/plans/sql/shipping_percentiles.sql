-- Nearest-rank percentiles of shipping days per region and month.
SELECT region_id, month, count(*) AS total_orders,
       list(ship_days ORDER BY ship_days)[(50 * total_orders + 99) // 100] AS p50_days,
       list(ship_days ORDER BY ship_days)[(90 * total_orders + 99) // 100] AS p90_days,
       list(ship_days ORDER BY ship_days)[(99 * total_orders + 99) // 100] AS p99_days,
       count(*) FILTER (ship_days > 7) AS slow_orders
FROM wide_orders
WHERE has_region AND ship_days IS NOT NULL
GROUP BY region_id, month
