SELECT min(registration_date) AS min_reg_date, max(registration_date) AS max_reg_date,
       min(model_year) AS min_year, max(model_year) AS max_year
FROM vehicles
