-- TPC-H orders with their ship date, segment and region.
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       (SELECT max(l_shipdate)::DATE FROM lineitem WHERE l_orderkey = o_orderkey) AS ship_date,
       o_orderstatus AS status, c_mktsegment AS segment, n_regionkey::BIGINT AS region_id,
       r_name AS region_name
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
