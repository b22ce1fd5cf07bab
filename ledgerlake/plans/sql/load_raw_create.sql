SELECT 'transactions' AS table_name, COUNT(*) AS row_count, ['transaction_id', 'transaction_date', 'product_id', 'distributor_id', 'salesperson_id', 'quantity', 'unit_price_ngn', 'discount_pct', 'discount_amount_ngn', 'revenue_ngn', 'cogs_ngn', 'gross_profit_ngn', 'payment_method', 'delivery_status', 'transaction_status', 'notes'] AS columns FROM transactions
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS row_count, ['product_id', 'product_name', 'category', 'unit_price_ngn', 'unit_cost_ngn', 'pack_size', 'is_active'] AS columns FROM products
UNION ALL
SELECT 'distributors' AS table_name, COUNT(*) AS row_count, ['distributor_id', 'distributor_name', 'region', 'city', 'outlet_type', 'onboarding_date', 'is_active'] AS columns FROM distributors
UNION ALL
SELECT 'salespersons' AS table_name, COUNT(*) AS row_count, ['salesperson_id', 'salesperson_name', 'region', 'team', 'hire_date', 'monthly_target_ngn'] AS columns FROM salespersons
UNION ALL
SELECT 'monthly_targets' AS table_name, COUNT(*) AS row_count, ['record_id', 'salesperson_id', 'target_year', 'target_month', 'region', 'target_revenue_ngn', 'actual_revenue_ngn'] AS columns FROM monthly_targets
UNION ALL
SELECT 'date_table' AS table_name, COUNT(*) AS row_count, ['calendar_date', 'calendar_year', 'calendar_quarter', 'calendar_month', 'month_name', 'iso_week', 'day_of_week', 'is_weekend', 'is_month_end'] AS columns FROM date_table
