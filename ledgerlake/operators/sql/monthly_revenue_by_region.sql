SELECT year, month, region, COUNT(*) AS transactions,
    CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue, CAST(SUM(gross_profit_ngn) AS DECIMAL(38, 2)) AS gross_profit
FROM mart_sales_performance GROUP BY year, month, region
