WITH g AS (
    SELECT year, category, product_name, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS total_revenue
    FROM mart_sales_performance WHERE year IS NOT NULL GROUP BY year, category, product_name
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, category ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM g
)
SELECT year, category, rank, product_name, total_revenue FROM r WHERE rank <= 3
