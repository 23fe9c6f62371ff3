SELECT c.vehicle_class, min(v.num_doors) AS min_doors, max(v.num_doors) AS max_doors
FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
GROUP BY c.vehicle_class
