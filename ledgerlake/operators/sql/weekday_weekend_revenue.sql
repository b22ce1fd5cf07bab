WITH j AS (
    SELECT c.year, c.is_weekend, COUNT(*) AS transactions, CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM stg_transactions t JOIN stg_date c ON c.date = t.transaction_date GROUP BY c.year, c.is_weekend
), d AS (
    SELECT year, is_weekend, COUNT(*) AS days FROM stg_date GROUP BY year, is_weekend
)
SELECT d.year, d.is_weekend, COALESCE(j.transactions, 0) AS transactions,
    CAST(COALESCE(j.revenue, 0) AS DECIMAL(38, 2)) AS revenue, d.days,
    CAST(CASE WHEN (d.days) = 0 THEN NULL ELSE sign(COALESCE(j.revenue, 0)) * sign(d.days) * ((200 * abs(CAST((COALESCE(j.revenue, 0)) * 100 AS HUGEINT)) + abs(CAST((d.days) * 100 AS HUGEINT))) // (2 * abs(CAST((d.days) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS revenue_per_day
FROM d LEFT JOIN j ON d.year = j.year AND d.is_weekend = j.is_weekend
