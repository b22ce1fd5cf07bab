SELECT * FROM stg_salespersons
