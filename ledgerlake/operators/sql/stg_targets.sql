SELECT * FROM stg_targets
