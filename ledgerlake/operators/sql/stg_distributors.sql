SELECT * FROM stg_distributors
