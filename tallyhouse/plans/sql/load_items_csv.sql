-- The outcome of each raw CSV line, and its values if loaded.
WITH split AS (
  SELECT record_no, body,
         [nullif(trim(field, ' '), '') FOR field IN string_split(body, ',')] AS fields,
         [if(regexp_full_match(field, '-?\d+'), field, NULL) FOR field IN fields] AS wholes,
         [if(regexp_full_match(field, '-?\d+(\.\d+)?'), field, NULL) FOR field IN fields]
           AS decimals
  FROM raw_items
), typed AS (
  SELECT record_no, try_cast(wholes[1] AS BIGINT) AS item_id,
         try_cast(wholes[2] AS BIGINT) AS order_id,
         try_cast(wholes[3] AS BIGINT) AS product_id, try_cast(wholes[4] AS BIGINT) AS quantity,
         try_cast(try_cast(decimals[5] AS DECIMAL(38, 4)) AS DECIMAL(5, 4)) AS discount,
         try_cast(try_cast(decimals[6] AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) AS revenue,
         CASE WHEN coalesce(trim(body, ' '), '') = '' OR fields[1] = 'item_id' THEN 'skipped'
              WHEN len(fields) <> 6 THEN 'field_count'
              WHEN list_count(fields) > list_count([item_id, order_id, product_id, quantity])
                                        + list_count([discount, revenue]) THEN 'bad_number'
              WHEN item_id IS NULL OR quantity IS NULL OR revenue IS NULL THEN 'missing'
              ELSE 'valid' END AS verdict
  FROM split
), loaded AS (
  FROM typed WHERE verdict = 'valid' QUALIFY record_no = min(record_no) OVER (PARTITION BY item_id)
)
SELECT record_no,
       CASE WHEN loaded.verdict = 'valid' THEN 'loaded'
            WHEN typed.verdict = 'valid' THEN 'duplicate'
            ELSE typed.verdict END AS outcome,
       loaded.* EXCLUDE (record_no, verdict)
FROM typed LEFT JOIN loaded USING (record_no)
