SELECT vehicle_id, 'brand_id' AS fk_column, brand_id AS fk_value FROM vehicles
  WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'line_id', line_id FROM vehicles
  WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM lines_name WHERE line_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'version_id', version_id FROM vehicles
  WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM versions WHERE version_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'vehicle_class_id', vehicle_class_id FROM vehicles
  WHERE vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes WHERE vehicle_class_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'body_type_id', body_type_id FROM vehicles
  WHERE body_type_id IS NOT NULL AND body_type_id NOT IN (SELECT body_type_id FROM body_types WHERE body_type_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'vehicle_status_id', vehicle_status_id FROM vehicles
  WHERE vehicle_status_id IS NOT NULL AND vehicle_status_id NOT IN (SELECT vehicle_status_id FROM vehicle_statuses WHERE vehicle_status_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'service_mode_id', service_mode_id FROM vehicles
  WHERE service_mode_id IS NOT NULL AND service_mode_id NOT IN (SELECT service_mode_id FROM service_mode WHERE service_mode_id IS NOT NULL)
UNION ALL SELECT vehicle_id, 'city_id', city_id FROM vehicles
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
