-- The monthly report over TPC-H orders. A float counts by its shortest decimal text.
WITH priced AS (
  SELECT l_orderkey,
         try_cast(try_cast(l_discount::VARCHAR AS DECIMAL(38, 4)) AS DECIMAL(5, 4)) AS discount,
         try_cast(round(try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2))::DECIMAL(38, 2)
                        * (1 - discount), 2) AS DECIMAL(18, 2)) AS revenue
  FROM lineitem
)
SELECT left(o_orderdate::VARCHAR, 7) AS month, sum(revenue) AS total_revenue,
       count(DISTINCT o_orderkey) AS total_orders,
       round((1000 * total_revenue)::HUGEINT // nullif(count(revenue), 0) * 0.001, 2)
         AS avg_order_value
FROM priced JOIN orders ON o_orderkey = l_orderkey
GROUP BY month
