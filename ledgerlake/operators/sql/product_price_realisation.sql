WITH p AS (
    SELECT product_id, MIN(unit_price_ngn) AS catalogue_price FROM stg_products
    WHERE product_id IS NOT NULL AND unit_price_ngn IS NOT NULL GROUP BY product_id
), g AS (
    SELECT t.product_id, CAST(year(t.transaction_date) AS INTEGER) AS year, CAST(month(t.transaction_date) AS INTEGER) AS month,
        COUNT(*) AS transactions, CAST(SUM(t.quantity) AS BIGINT) AS quantity,
        CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue,
        CAST(SUM(t.quantity * p.catalogue_price) AS DECIMAL(38, 2)) AS catalogue_revenue
    FROM stg_transactions t JOIN p ON t.product_id = p.product_id
    WHERE t.quantity IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(CASE WHEN (catalogue_revenue) = 0 THEN NULL ELSE sign(revenue) * sign(catalogue_revenue) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((catalogue_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((catalogue_revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS realisation_percent FROM g
