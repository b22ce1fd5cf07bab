WITH dated AS (SELECT * FROM mart_sales_performance WHERE year IS NOT NULL AND month IS NOT NULL),
levels AS (
    SELECT 'all' AS level, year, month, NULL AS region, NULL AS category, * EXCLUDE (year, month, region, category) FROM dated
    UNION ALL SELECT 'region', year, month, region, NULL, * EXCLUDE (year, month, region, category) FROM dated
    UNION ALL SELECT 'category', year, month, NULL, category, * EXCLUDE (year, month, region, category) FROM dated
    UNION ALL SELECT 'region_category', year, month, region, category, * EXCLUDE (year, month, region, category) FROM dated
),
months AS (
    SELECT
        level, year, month, region, category, COUNT(*) AS transactions, COUNT(DISTINCT distributor_name) AS distributors,
        CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue, CAST(SUM(gross_profit_ngn) AS DECIMAL(38, 2)) AS gross_profit,
        COUNT(*) FILTER (transaction_status = 'Returned') AS returned
    FROM levels
    GROUP BY level, year, month, region, category
)
SELECT
    m.level, m.year, m.month, m.region, m.category, m.transactions, m.distributors, m.revenue, m.gross_profit,
    CAST(((20000 * m.returned::HUGEINT + m.transactions) // (2 * m.transactions)) * 0.01 AS DECIMAL(38, 2)) AS returned_percent,
    CAST((
        SELECT SUM(e.revenue) FROM months e
        WHERE e.level = m.level AND e.region IS NOT DISTINCT FROM m.region AND e.category IS NOT DISTINCT FROM m.category
            AND e.year = m.year AND e.month <= m.month
    ) AS DECIMAL(38, 2)) AS revenue_to_date,
    y.revenue AS revenue_year_ago
FROM months m
LEFT JOIN months y ON y.level = m.level AND y.region IS NOT DISTINCT FROM m.region AND y.category IS NOT DISTINCT FROM m.category
    AND y.year = m.year - 1 AND y.month = m.month
