SELECT transaction_id, distributor_id FROM stg_transactions WHERE distributor_id IS NULL
