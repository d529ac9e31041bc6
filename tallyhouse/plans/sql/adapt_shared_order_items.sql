-- TPC-H lines as order lines, numbered in file order. A float counts by its shortest decimal text.
SELECT row_number() OVER () AS item_id, l_orderkey AS order_id, l_partkey AS product_id,
       try_cast(try_cast(l_quantity::VARCHAR AS DECIMAL(38, 0)) AS BIGINT) AS quantity,
       try_cast(try_cast(l_discount::VARCHAR AS DECIMAL(38, 4)) AS DECIMAL(5, 4)) AS discount,
       try_cast(round(try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2))::DECIMAL(38, 2)
                      * (1 - discount), 2) AS DECIMAL(18, 2)) AS revenue
FROM lineitem
