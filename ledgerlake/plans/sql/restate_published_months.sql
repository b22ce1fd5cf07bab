-- The greatest version of each id counts, and the later sheet's before the stored one's.
WITH versions AS (
    SELECT 'before' AS state, 0 AS sheet, * FROM transactions
    UNION ALL SELECT 'after', 0, * FROM transactions
    UNION ALL SELECT 'after', 1, * FROM transaction_updates
),
facts AS (
    SELECT * FROM versions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, transaction_id
        ORDER BY
            sheet DESC, transaction_date DESC NULLS LAST, product_id DESC NULLS LAST, distributor_id DESC NULLS LAST, salesperson_id
            DESC NULLS LAST, quantity DESC NULLS LAST, unit_price_ngn DESC NULLS LAST, discount_pct DESC NULLS LAST,
            discount_amount_ngn DESC NULLS LAST, revenue_ngn DESC NULLS LAST, cogs_ngn DESC NULLS LAST, gross_profit_ngn
            DESC NULLS LAST, payment_method DESC NULLS LAST, delivery_status DESC NULLS LAST, transaction_status DESC
            NULLS LAST, notes DESC NULLS LAST
    ) = 1
),
sales AS (
    SELECT
        f.state, c.year, c.month, d.region, COALESCE(TRY_CAST(f.revenue_ngn AS DECIMAL(18, 2)), 0) AS revenue,
        f.state = 'after' AND f.transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL) AS is_new
    FROM facts f
    LEFT JOIN stg_products p ON f.product_id = p.product_id
    LEFT JOIN stg_distributors d ON COALESCE(f.distributor_id, 'UNKNOWN') = d.distributor_id
    LEFT JOIN stg_salespersons s ON f.salesperson_id = s.salesperson_id
    LEFT JOIN stg_date c ON CAST(f.transaction_date AS DATE) = c.date
)
SELECT
    year, month, region,
    COUNT(*) FILTER (state = 'before') AS transactions_before,
    COUNT(*) FILTER (state = 'after') AS transactions_after,
    CAST(COALESCE(SUM(revenue) FILTER (state = 'before'), 0) AS DECIMAL(38, 2)) AS revenue_before,
    CAST(COALESCE(SUM(revenue) FILTER (state = 'after'), 0) AS DECIMAL(38, 2)) AS revenue_after,
    CAST(COALESCE(SUM(revenue) FILTER (is_new), 0) AS DECIMAL(38, 2)) AS revenue_new,
    CAST(SUM(CASE WHEN is_new THEN 0 WHEN state = 'after' THEN revenue ELSE -revenue END) AS DECIMAL(38, 2)) AS revenue_corrected
FROM sales
GROUP BY year, month, region
