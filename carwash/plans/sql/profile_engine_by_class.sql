SELECT c.vehicle_class, min(v.engine_displacement_cc) AS min_cc, max(v.engine_displacement_cc) AS max_cc
FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
GROUP BY c.vehicle_class
