WITH g AS (
    SELECT d.outlet_type, d.region, COUNT(DISTINCT t.distributor_id) AS distributors, COUNT(*) AS transactions,
        CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM stg_transactions t JOIN stg_distributors d ON t.distributor_id = d.distributor_id
    GROUP BY d.outlet_type, d.region
)
SELECT *, CAST(CASE WHEN (transactions) = 0 THEN NULL ELSE sign(revenue) * sign(transactions) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((transactions) * 100 AS HUGEINT))) // (2 * abs(CAST((transactions) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS mean_revenue FROM g
