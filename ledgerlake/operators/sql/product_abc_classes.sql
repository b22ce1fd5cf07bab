WITH p AS (
    SELECT product_id, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue FROM stg_transactions
    WHERE product_id IS NOT NULL AND year(transaction_date) = 2025 GROUP BY product_id
), c AS (
    SELECT *, COALESCE(SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        SUM(revenue) OVER () AS total
    FROM p
), b AS (SELECT product_id, revenue, CAST(CASE WHEN (total) = 0 THEN NULL ELSE sign(before) * sign(total) * ((20000 * abs(CAST((before) * 100 AS HUGEINT)) + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS before_percent FROM c)
SELECT *, CASE WHEN before_percent < 80 THEN 'A' WHEN before_percent < 95 THEN 'B' ELSE 'C' END AS class FROM b
