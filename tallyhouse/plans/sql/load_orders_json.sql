-- The outcome of each raw JSON order, and its values if loaded.
WITH objects AS (
  SELECT record_no, body
  FROM raw_orders
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), members AS (
  SELECT record_no, unnest(json_keys(body)) AS name,
         unnest(json_extract_string(body, '$.*')) AS text,
         generate_subscripts(json_keys(body), 1) AS place
  FROM objects
), texts AS (
  SELECT record_no,
         arg_max_null(text, place) FILTER (name = 'order_id') AS id,
         arg_max_null(text, place) FILTER (name = 'customer_id') AS buyer,
         arg_max_null(text, place) FILTER (name = 'order_date') AS ordered,
         arg_max_null(text, place) FILTER (name = 'ship_date') AS shipped,
         if(bool_or(name = 'status'), arg_max_null(text, place) FILTER (name = 'status'),
            'Completed')
           AS status
  FROM objects LEFT JOIN members USING (record_no)
  GROUP BY record_no
), typed AS (
  SELECT record_no,
         if(regexp_full_match(id, '-?\d+'), try_cast(id AS BIGINT), NULL) AS order_id,
         if(regexp_full_match(buyer, '-?\d+'), try_cast(buyer AS BIGINT), NULL) AS customer_id,
         if(regexp_full_match(ordered, '\d{4}-\d\d-\d\d') AND ordered >= '0001',
            try_cast(ordered AS DATE), NULL) AS order_date,
         if(regexp_full_match(shipped, '\d{4}-\d\d-\d\d') AND shipped >= '0001',
            try_cast(shipped AS DATE), NULL) AS ship_date,
         status,
         CASE WHEN id IS NULL OR ordered IS NULL OR shipped IS NULL THEN 'missing'
              WHEN order_id IS NULL OR (buyer IS NOT NULL AND customer_id IS NULL) THEN 'bad_id'
              ELSE 'valid' END AS verdict
  FROM texts
), loaded AS (
  FROM typed WHERE verdict = 'valid' QUALIFY record_no = min(record_no) OVER (PARTITION BY order_id)
)
SELECT record_no,
       CASE WHEN loaded.verdict = 'valid' THEN 'loaded'
            WHEN typed.verdict = 'valid' THEN 'duplicate'
            ELSE coalesce(typed.verdict, 'malformed') END AS outcome,
       loaded.* EXCLUDE (record_no, verdict)
FROM raw_orders LEFT JOIN typed USING (record_no) LEFT JOIN loaded USING (record_no)
