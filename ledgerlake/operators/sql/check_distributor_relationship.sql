SELECT t.transaction_id, t.distributor_id FROM stg_transactions t
WHERE t.distributor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_distributors d WHERE d.distributor_id = t.distributor_id)
