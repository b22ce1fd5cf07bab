WITH p AS (
    SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'transaction_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_date IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'product_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'distributor_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distributor_id IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'salesperson_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'quantity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'unit_price_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE unit_price_ngn IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'discount_pct' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE discount_pct IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'discount_amount_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE discount_amount_ngn IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'revenue_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE revenue_ngn IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'cogs_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE cogs_ngn IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'gross_profit_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE gross_profit_ngn IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'payment_method' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE payment_method IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'delivery_status' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE delivery_status IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'transaction_status' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_status IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'notes' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE notes IS NULL) AS n_null FROM transactions
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_name IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'category' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE category IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'unit_price_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE unit_price_ngn IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'unit_cost_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE unit_cost_ngn IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'pack_size' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE pack_size IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'is_active' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_active IS NULL) AS n_null FROM products
    UNION ALL
    SELECT 'distributors' AS table_name, 'distributor_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distributor_id IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'distributor_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distributor_name IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'region' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE region IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'city' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE city IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'outlet_type' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE outlet_type IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'onboarding_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE onboarding_date IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'distributors' AS table_name, 'is_active' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_active IS NULL) AS n_null FROM distributors
    UNION ALL
    SELECT 'salespersons' AS table_name, 'salesperson_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'salespersons' AS table_name, 'salesperson_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE salesperson_name IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'salespersons' AS table_name, 'region' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE region IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'salespersons' AS table_name, 'team' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE team IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'salespersons' AS table_name, 'hire_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE hire_date IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'salespersons' AS table_name, 'monthly_target_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE monthly_target_ngn IS NULL) AS n_null FROM salespersons
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'record_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE record_id IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'salesperson_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'target_year' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE target_year IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'target_month' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE target_month IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'region' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE region IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'target_revenue_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE target_revenue_ngn IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'monthly_targets' AS table_name, 'actual_revenue_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE actual_revenue_ngn IS NULL) AS n_null FROM monthly_targets
    UNION ALL
    SELECT 'date_table' AS table_name, 'calendar_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE calendar_date IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'calendar_year' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE calendar_year IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'calendar_quarter' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE calendar_quarter IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'calendar_month' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE calendar_month IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'month_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE month_name IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'iso_week' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE iso_week IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'day_of_week' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE day_of_week IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'is_weekend' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_weekend IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'date_table' AS table_name, 'is_month_end' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_month_end IS NULL) AS n_null FROM date_table
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'transaction_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'transaction_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_date IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'product_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'distributor_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE distributor_id IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'salesperson_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'quantity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'unit_price_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE unit_price_ngn IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'discount_pct' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE discount_pct IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'discount_amount_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE discount_amount_ngn IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'revenue_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE revenue_ngn IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'cogs_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE cogs_ngn IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'gross_profit_ngn' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE gross_profit_ngn IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'payment_method' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE payment_method IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'delivery_status' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE delivery_status IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'transaction_status' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE transaction_status IS NULL) AS n_null FROM transaction_updates
    UNION ALL
    SELECT 'transaction_updates' AS table_name, 'notes' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE notes IS NULL) AS n_null FROM transaction_updates
)
SELECT table_name, column_name, n_rows, n_null, CAST(CASE WHEN (n_rows) = 0 THEN NULL ELSE sign(n_null) * sign(n_rows) * ((20000 * abs(CAST((n_null) * 100 AS HUGEINT)) + abs(CAST((n_rows) * 100 AS HUGEINT))) // (2 * abs(CAST((n_rows) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS null_percent FROM p
