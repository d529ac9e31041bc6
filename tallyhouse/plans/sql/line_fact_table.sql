-- Every line with the attributes that its links lead to.
SELECT item_id, order_id, order_day AS order_date, customer_id, segment, region_id, region_name,
       product_id, product_name, category, sub_category, quantity, discount, revenue
FROM wide_lines
