-- The outcome of each line change.
SELECT DISTINCT change_id,
       CASE WHEN change_type NOT IN ('insert', 'update', 'delete') THEN 'bad_type'
            WHEN change_type = 'delete' THEN 'accepted'
            WHEN quantity IS NULL OR revenue IS NULL THEN 'missing'
            WHEN product_id IS NOT NULL AND product_name IS NULL THEN 'unknown_product'
            ELSE 'accepted' END AS outcome,
       timezone('UTC', changed_at)::DATE AS change_day, change_type, item_id, revenue
FROM item_changes LEFT JOIN products USING (product_id)
