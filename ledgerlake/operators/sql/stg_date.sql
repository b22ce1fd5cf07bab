SELECT * FROM stg_date
