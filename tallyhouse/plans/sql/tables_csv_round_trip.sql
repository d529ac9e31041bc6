-- Customers after a trip through CSV, which cannot tell empty text from null.
SELECT customer_id, nullif(customer_name, '') AS customer_name, nullif(email, '') AS email,
       region_id, nullif(segment, '') AS segment
FROM customers
