SELECT v.vehicle_id, v.brand_id, v.line_id, v.version_id, v.vehicle_class_id, v.body_type_id, v.registration_date,
       v.plate_number, v.vehicle_status_id, v.service_mode_id, v.city_id, v.model_year, v.engine_displacement_cc,
       CAST(CASE WHEN lower(c.vehicle_class) = 'motorcycle' THEN 0 ELSE v.num_doors END AS INTEGER) AS num_doors
FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
