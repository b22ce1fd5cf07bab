SELECT product_name, COUNT(DISTINCT product_id) AS n_ids, list_sort(list(DISTINCT product_id)) AS product_ids
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_name HAVING COUNT(DISTINCT product_id) >= 2
