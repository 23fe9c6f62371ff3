SELECT v.*, c.vehicle_class, b.brand_name, l.line_name, ve.version_name, bt.body_type, s.vehicle_status,
       sm.service_mode, ci.city_name
FROM vehicles v
LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
LEFT JOIN brands b ON v.brand_id = b.brand_id
LEFT JOIN lines_name l ON v.line_id = l.line_id
LEFT JOIN versions ve ON v.version_id = ve.version_id
LEFT JOIN body_types bt ON v.body_type_id = bt.body_type_id
LEFT JOIN vehicle_statuses s ON v.vehicle_status_id = s.vehicle_status_id
LEFT JOIN service_mode sm ON v.service_mode_id = sm.service_mode_id
LEFT JOIN cities ci ON v.city_id = ci.city_id
