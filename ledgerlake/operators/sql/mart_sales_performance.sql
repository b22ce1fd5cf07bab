SELECT * FROM mart_sales_performance
