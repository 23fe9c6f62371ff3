SELECT date_trunc('month', v.registration_date)::DATE AS month, c.vehicle_class, count(*) AS n_rows
FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
GROUP BY 1, 2
