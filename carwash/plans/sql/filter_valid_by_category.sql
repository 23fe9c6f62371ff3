SELECT v.* FROM vehicles v JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
WHERE (lower(c.vehicle_class) IN ('car', 'pickup') AND v.num_doors BETWEEN 2 AND 5)
   OR (lower(c.vehicle_class) = 'truck' AND v.num_doors BETWEEN 1 AND 4)
