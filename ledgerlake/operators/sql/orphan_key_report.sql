WITH k AS (
    SELECT 'product_id' AS key_name, product_id AS v, revenue_ngn FROM stg_transactions
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
    UNION ALL
    SELECT 'distributor_id', distributor_id, revenue_ngn FROM stg_transactions
    WHERE distributor_id IS NOT NULL AND distributor_id NOT IN (SELECT distributor_id FROM stg_distributors WHERE distributor_id IS NOT NULL)
    UNION ALL
    SELECT 'salesperson_id', salesperson_id, revenue_ngn FROM stg_transactions
    WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL)
), n AS (SELECT * FROM (VALUES ('product_id'), ('distributor_id'), ('salesperson_id')) AS t(key_name))
SELECT n.key_name, COUNT(k.v) AS orphan_rows, COUNT(DISTINCT k.v) AS orphan_ids,
    CAST(COALESCE(SUM(k.revenue_ngn), 0) AS DECIMAL(38, 2)) AS orphan_revenue
FROM n LEFT JOIN k ON n.key_name = k.key_name GROUP BY n.key_name
