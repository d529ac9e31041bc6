-- Lines charged differently from list price, quantity and discount.
SELECT item_id, product_id, revenue,
       round(unit_price::DECIMAL(38, 2) * quantity * (1 - coalesce(discount, 0)), 2)
         AS expected_revenue,
       revenue - expected_revenue AS difference
FROM wide_lines
WHERE has_product AND difference <> 0
