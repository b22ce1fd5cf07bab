WITH sold AS (
    SELECT 'product_id' AS key_name, product_id AS id, revenue_ngn FROM stg_transactions
    UNION ALL SELECT 'distributor_id', distributor_id, revenue_ngn FROM stg_transactions
    UNION ALL SELECT 'salesperson_id', salesperson_id, revenue_ngn FROM stg_transactions
),
known AS (
    SELECT DISTINCT key_name, id, lower(regexp_replace(id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS alike
    FROM (
        SELECT 'product_id' AS key_name, product_id AS id FROM stg_products
        UNION ALL SELECT 'distributor_id', distributor_id FROM stg_distributors
        UNION ALL SELECT 'salesperson_id', salesperson_id FROM stg_salespersons
    )
    WHERE id IS NOT NULL
),
orphans AS (
    SELECT key_name, id, COUNT(*) AS transactions, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM sold
    WHERE id IS NOT NULL AND (key_name, id) NOT IN (SELECT (key_name, id) FROM known)
    GROUP BY key_name, id
)
SELECT
    o.key_name, o.id, CASE WHEN COUNT(*) = 1 THEN MIN(k.id) END AS matched_id,
    ANY_VALUE(o.transactions) AS transactions, ANY_VALUE(o.revenue) AS revenue
FROM orphans o
JOIN known k ON k.key_name = o.key_name AND k.alike = lower(regexp_replace(o.id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
GROUP BY o.key_name, o.id
