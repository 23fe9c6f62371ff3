SELECT vehicle_class_id, num_doors, count(*) AS n_rows FROM vehicles GROUP BY vehicle_class_id, num_doors
