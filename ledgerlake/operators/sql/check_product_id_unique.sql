SELECT product_id, COUNT(*) AS n_records FROM stg_products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
