WITH c AS (
    SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name,
        (SELECT COUNT(*) FROM stg_transactions WHERE transaction_id IS NULL) AS failures
    UNION ALL SELECT 'stg_transactions', 'distributor_id', 'not_null',
        (SELECT COUNT(*) FROM stg_transactions WHERE distributor_id IS NULL)
    UNION ALL SELECT 'stg_transactions', 'distributor_id', 'relationships',
        (SELECT COUNT(*) FROM stg_transactions t WHERE t.distributor_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM stg_distributors d WHERE d.distributor_id = t.distributor_id))
    UNION ALL SELECT 'stg_products', 'product_id', 'unique',
        (SELECT COUNT(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null',
        (SELECT COUNT(*) FROM stg_products WHERE product_id IS NULL)
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
