-- Every order with the totals of its lines.
SELECT order_id, customer_id, order_day AS order_date, month, ship_days AS days_to_ship,
       count(item_id) AS line_items, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue
FROM wide_orders LEFT JOIN order_items USING (order_id)
GROUP BY ALL
