WITH a AS (
    SELECT salesperson_id, year(transaction_date) AS year, month(transaction_date) AS month,
        SUM(revenue_ngn) AS revenue
    FROM stg_transactions WHERE salesperson_id IS NOT NULL GROUP BY 1, 2, 3
), r AS (
    SELECT t.region, t.year, CAST(floor((t.month - 1) / 3) AS BIGINT) + 1 AS quarter,
        t.target_revenue_ngn, t.actual_revenue_ngn, CASE WHEN row_number() OVER (PARTITION BY t.salesperson_id, t.year, t.month
            ORDER BY t.region NULLS LAST, t.record_id NULLS FIRST) = 1 THEN COALESCE(a.revenue, 0) ELSE 0 END AS transaction_revenue_ngn
    FROM stg_targets t LEFT JOIN a ON t.salesperson_id = a.salesperson_id AND t.year = a.year AND t.month = a.month
), g AS (
    SELECT region, year, quarter, COUNT(*) AS target_records,
        CAST(SUM(target_revenue_ngn) AS DECIMAL(38, 2)) AS target_revenue,
        CAST(SUM(actual_revenue_ngn) AS DECIMAL(38, 2)) AS reported_revenue,
        CAST(SUM(transaction_revenue_ngn) AS DECIMAL(38, 2)) AS transaction_revenue
    FROM r GROUP BY region, year, quarter
)
SELECT *, CAST(CASE WHEN (target_revenue) = 0 THEN NULL ELSE sign(reported_revenue) * sign(target_revenue) * ((20000 * abs(CAST((reported_revenue) * 100 AS HUGEINT)) + abs(CAST((target_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((target_revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS reported_attainment_percent,
    CAST(CASE WHEN (target_revenue) = 0 THEN NULL ELSE sign(transaction_revenue) * sign(target_revenue) * ((20000 * abs(CAST((transaction_revenue) * 100 AS HUGEINT)) + abs(CAST((target_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((target_revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS transaction_attainment_percent
FROM g
