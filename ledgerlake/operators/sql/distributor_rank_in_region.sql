WITH g AS (
    SELECT region, distributor_name, COUNT(*) AS transactions, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS total_revenue
    FROM mart_sales_performance GROUP BY region, distributor_name
)
SELECT region, distributor_name, transactions, total_revenue,
    CAST(RANK() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS INTEGER) AS rank,
    CAST(CASE WHEN (SUM(total_revenue) OVER (PARTITION BY region)) = 0 THEN NULL ELSE sign(total_revenue) * sign(SUM(total_revenue) OVER (PARTITION BY region)) * ((20000 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + abs(CAST((SUM(total_revenue) OVER (PARTITION BY region)) * 100 AS HUGEINT))) // (2 * abs(CAST((SUM(total_revenue) OVER (PARTITION BY region)) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS share_percent
FROM g
