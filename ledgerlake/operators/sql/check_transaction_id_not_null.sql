SELECT transaction_id, distributor_id FROM stg_transactions WHERE transaction_id IS NULL
