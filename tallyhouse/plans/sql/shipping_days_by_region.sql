-- Mean days from order to shipment per region.
SELECT region_name,
       round(1000 * sum(ship_days) // nullif(count(ship_days), 0) * 0.001, 2) AS avg_days_to_ship,
       count(*) AS total_orders
FROM wide_orders
WHERE has_region
GROUP BY region_id, region_name
