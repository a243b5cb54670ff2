SELECT * FROM {{validate_spot}}
