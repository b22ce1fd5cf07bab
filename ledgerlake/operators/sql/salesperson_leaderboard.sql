WITH g AS (
    SELECT year, month, team, salesperson_id, salesperson_name, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM mart_sales_performance
    WHERE salesperson_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY year, month, team, salesperson_id, salesperson_name
)
SELECT *, CAST(RANK() OVER (PARTITION BY year, month, team ORDER BY revenue DESC) AS INTEGER) AS rank FROM g
