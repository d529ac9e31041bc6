-- The twelve standard reports as a Spark SQL script.
--
-- It expects regions, customers, products, sales_orders and order_items as tables or views, and
-- leaves each report as a temporary view under its own name. The sales_by_* views are the shared
-- rollups: each adds lines up to a key before that key is joined.
BEGIN

-- The day named by exactly yyyy-MM-dd; null for any other text.
CREATE OR REPLACE TEMPORARY FUNCTION valid_date(text STRING) RETURNS DATE
RETURN if(text RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z', try_cast(text AS DATE), NULL);

-- Two date functions for analysts' statements in the SQLite style. A date's time of day is midnight.
CREATE OR REPLACE TEMPORARY FUNCTION format_day(pattern STRING, day DATE) RETURNS STRING
RETURN array_join(transform(regexp_extract_all(pattern, '(?s)%.?|[^%]+', 0), piece ->
  CASE piece
    WHEN '%Y' THEN format_string('%04d', year(day))
    WHEN '%m' THEN format_string('%02d', month(day))
    WHEN '%d' THEN format_string('%02d', dayofmonth(day))
    WHEN '%F' THEN day::STRING
    WHEN '%j' THEN format_string('%03d', dayofyear(day))
    WHEN '%w' THEN (dayofweek(day) - 1)::STRING
    WHEN '%W' THEN format_string('%02d', (dayofyear(day) + 6 - weekday(day)) DIV 7)
    WHEN '%H' THEN '00'
    WHEN '%M' THEN '00'
    WHEN '%S' THEN '00'
    WHEN '%%' THEN '%'
    ELSE if(startswith(piece, '%'), raise_error('strftime does not support ' || piece), piece)
  END), '');

CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, text STRING) RETURNS STRING
RETURN if(valid_date(text) IS NULL, NULL, format_day(pattern, valid_date(text)));

CREATE OR REPLACE TEMPORARY FUNCTION julianday(text STRING) RETURNS DOUBLE
RETURN unix_date(valid_date(text)) + 2440587.5D;

-- A quotient cut off after three places, so that rounding it to one or two places rounds only once.
CREATE OR REPLACE TEMPORARY FUNCTION per(part DECIMAL(38, 8), whole DECIMAL(32, 2))
RETURNS DECIMAL(38, 3)
RETURN try_divide(1000 * part - try_mod(1000 * part, whole), whole) / 1000;

CREATE OR REPLACE TEMPORARY VIEW sales_by_order AS
SELECT /*+ MERGE(sales_orders) */ order_id, customer_id, valid_date(order_date) AS order_day,
       line_items, revenue
FROM (
  SELECT order_id, count(*) AS line_items, sum(revenue) AS revenue FROM order_items GROUP BY ALL
)
JOIN sales_orders USING (order_id);

CREATE OR REPLACE TEMPORARY VIEW sales_by_month AS
SELECT left(month_start::STRING, 7) AS month, line_items, orders, revenue
FROM (
  SELECT trunc(order_day, 'month') AS month_start, sum(line_items) AS line_items,
         count(*) AS orders, sum(revenue) AS revenue
  FROM sales_by_order
  GROUP BY ALL
);

CREATE OR REPLACE TEMPORARY VIEW sales_by_customer AS
SELECT customer_id, customer_name, segment, region_id, orders, revenue
FROM (
  SELECT customer_id, count(*) AS orders, sum(revenue) AS revenue FROM sales_by_order GROUP BY ALL
)
JOIN customers USING (customer_id);

CREATE OR REPLACE TEMPORARY VIEW sales_by_product AS
SELECT *
FROM (
  SELECT product_id, sum(quantity) AS units, sum(revenue)::DECIMAL(38, 2) AS revenue,
         per(100 * sum(discount), count(discount))::DECIMAL(38, 1) AS discount_pct
  FROM order_items
  GROUP BY product_id
)
JOIN products USING (product_id);

-- Revenue and orders per month. Here avg_order_value is the mean revenue of a line.
CREATE OR REPLACE TEMPORARY VIEW monthly_revenue AS
SELECT month, revenue AS total_revenue, orders AS total_orders,
       per(revenue, line_items)::DECIMAL(38, 2) AS avg_order_value
FROM sales_by_month
ORDER BY 1;

-- The ten products with most revenue.
CREATE OR REPLACE TEMPORARY VIEW top_products AS
SELECT product_name, category, sub_category, units AS units_sold, revenue AS total_revenue,
       discount_pct AS avg_discount_pct
FROM sales_by_product
ORDER BY revenue DESC, product_id
LIMIT 10;

-- Orders, buyers, revenue and share of revenue per region.
CREATE OR REPLACE TEMPORARY VIEW regional_sales AS
SELECT region_name, total_orders, unique_customers, total_revenue,
       per(100 * total_revenue, overall)::DECIMAL(38, 1) AS revenue_share_pct
FROM (
  SELECT *, sum(total_revenue) OVER () AS overall
  FROM (
    SELECT region_id, sum(orders) AS total_orders, count(*) AS unique_customers,
           sum(revenue) AS total_revenue
    FROM sales_by_customer
    GROUP BY ALL
  )
  JOIN regions USING (region_id)
)
ORDER BY total_revenue DESC, region_id;

-- Revenue, units and share of revenue per category.
CREATE OR REPLACE TEMPORARY VIEW category_revenue AS
SELECT * EXCEPT (overall), per(100 * total_revenue, overall)::DECIMAL(38, 1) AS revenue_share_pct
FROM (
  SELECT category, sum(revenue) AS total_revenue, sum(units) AS units_sold,
         sum(sum(revenue)) OVER () AS overall
  FROM sales_by_product
  GROUP BY category
)
ORDER BY total_revenue DESC, category;

-- Orders, buyers, revenue and revenue per order for each customer segment.
CREATE OR REPLACE TEMPORARY VIEW segment_kpis AS
SELECT segment, sum(orders) AS total_orders, count(*) AS unique_customers,
       sum(revenue) AS total_revenue,
       per(sum(revenue), sum(orders))::DECIMAL(38, 2) AS avg_order_value
FROM sales_by_customer
GROUP BY segment
ORDER BY total_revenue DESC, segment;

-- Growth over the previous month that had sales.
CREATE OR REPLACE TEMPORARY VIEW mom_growth AS
SELECT month, revenue, earlier AS prev_month_revenue,
       per(100 * (revenue - earlier), earlier)::DECIMAL(38, 1) AS mom_growth_pct
FROM (
  SELECT month, revenue, lag(revenue) OVER calendar AS earlier
  FROM sales_by_month
  WINDOW calendar AS (ORDER BY month)
)
ORDER BY 1;

-- Revenue accumulated month by month.
CREATE OR REPLACE TEMPORARY VIEW running_total AS
SELECT month, revenue AS monthly_revenue, sum(revenue) OVER calendar AS running_total
FROM sales_by_month
WINDOW calendar AS (ORDER BY month)
ORDER BY 1;

-- Every product sold in each region, ranked by revenue. No region is sorted in one task: the
-- distinct amounts are ranked within narrow bands, and the sizes of the higher bands are added.
CREATE OR REPLACE TEMPORARY VIEW region_product_rank AS
WITH sold AS (
  SELECT region_id, product_id, product_name, category, total_revenue
  FROM (
    SELECT /*+ MERGE(order_items) */ region_id, product_id,
           sum(revenue)::DECIMAL(38, 2) AS total_revenue
    FROM sales_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id)
    GROUP BY ALL
  )
  JOIN products USING (product_id)
), amounts AS (
  SELECT region_id, total_revenue, count(*) AS tied,
         floor(128 * signum(total_revenue) * log1p(abs(total_revenue))) AS band
  FROM sold
  GROUP BY region_id, total_revenue
), bands AS (
  SELECT region_id, band,
         sum(sum(tied)) OVER (PARTITION BY region_id ORDER BY band DESC) - sum(tied) AS above_band
  FROM amounts
  GROUP BY region_id, band
), places AS (
  SELECT region_id, band, total_revenue,
         sum(tied) OVER (PARTITION BY region_id, band ORDER BY total_revenue DESC) - tied AS above
  FROM amounts
)
SELECT region_name, product_name, category, total_revenue, 1 + above_band + above AS region_rank
FROM places
JOIN bands USING (region_id, band)
JOIN sold USING (region_id, total_revenue)
JOIN regions USING (region_id)
ORDER BY region_name, region_rank, region_id, product_id;

-- Customers ranked tenth or better, ties kept. Only the ten highest totals have to be ranked.
CREATE OR REPLACE TEMPORARY VIEW top_customers AS
WITH located AS (
  SELECT customer_id, customer_name, segment, region_name, revenue, orders
  FROM sales_by_customer JOIN regions USING (region_id)
), places AS (
  SELECT DISTINCT revenue, (rank() OVER (ORDER BY revenue DESC))::BIGINT AS revenue_rank
  FROM (
    SELECT * FROM located
    ORDER BY revenue DESC, orders, customer_name, segment, region_name
    LIMIT 10
  )
)
SELECT customer_id, customer_name, segment, region_name, revenue AS total_revenue,
       orders AS total_orders, revenue_rank
FROM located JOIN places USING (revenue)
ORDER BY revenue_rank, customer_id;

-- Lines, revenue and the mean of each line's revenue per unit, in each discount band.
CREATE OR REPLACE TEMPORARY VIEW discount_impact AS
SELECT discount_band, count(*) AS line_items, sum(revenue)::DECIMAL(38, 2) AS total_revenue,
       per(sum(per_unit), count(per_unit))::DECIMAL(38, 2) AS avg_revenue_per_unit
FROM (
  SELECT revenue, try_divide(revenue, quantity)::DECIMAL(24, 8) AS per_unit,
         -- The bands and their inclusive upper edges. An unknown discount falls in the last.
         CASE WHEN discount = 0 THEN 'No Discount'
              WHEN discount <= 0.10 THEN '1–10%'
              WHEN discount <= 0.20 THEN '11–20%'
              ELSE '20%+' END AS discount_band
  FROM order_items
)
GROUP BY discount_band
ORDER BY total_revenue DESC, discount_band;

-- Revenue and orders per calendar quarter. Undated sales are Q4 of a null year.
CREATE OR REPLACE TEMPORARY VIEW quarterly_revenue AS
SELECT left(month, 4) AS year, 'Q' || coalesce((right(month, 2)::INT + 2) DIV 3, 4) AS quarter,
       sum(revenue) AS quarterly_revenue, sum(orders) AS total_orders
FROM sales_by_month
GROUP BY ALL
ORDER BY 1, 2;

-- Mean days from order to shipment per region. Orders without lines count.
CREATE OR REPLACE TEMPORARY VIEW shipping_days_by_region AS
WITH waits AS (
  SELECT customer_id, datediff(valid_date(ship_date), valid_date(order_date)) AS days
  FROM sales_orders
), per_customer AS (
  SELECT customer_id, sum(days) AS days, count(days) AS shipped, count(*) AS orders
  FROM waits
  GROUP BY ALL
), per_region AS (
  SELECT region_id, per(sum(days), sum(shipped))::DECIMAL(38, 2) AS avg_days_to_ship,
         sum(orders) AS total_orders
  FROM per_customer JOIN customers USING (customer_id)
  GROUP BY region_id
)
SELECT region_name, avg_days_to_ship, total_orders
FROM per_region JOIN regions USING (region_id)
ORDER BY avg_days_to_ship, region_id;

END
