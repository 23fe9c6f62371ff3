SELECT vehicle_id, count(*) AS n_rows FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1 OR vehicle_id IS NULL
