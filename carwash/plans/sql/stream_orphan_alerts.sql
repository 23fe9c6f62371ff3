-- @feed_parsed
, good AS (SELECT * FROM parsed WHERE reason IS NULL)
SELECT feed_file, line_no, 'brand_id' AS fk_column, brand_id AS fk_value FROM good
  WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands)
UNION ALL SELECT feed_file, line_no, 'line_id', line_id FROM good
  WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM lines_name)
UNION ALL SELECT feed_file, line_no, 'version_id', version_id FROM good
  WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM versions)
UNION ALL SELECT feed_file, line_no, 'vehicle_class_id', vehicle_class_id FROM good
  WHERE vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes)
UNION ALL SELECT feed_file, line_no, 'body_type_id', body_type_id FROM good
  WHERE body_type_id IS NOT NULL AND body_type_id NOT IN (SELECT body_type_id FROM body_types)
UNION ALL SELECT feed_file, line_no, 'vehicle_status_id', vehicle_status_id FROM good
  WHERE vehicle_status_id IS NOT NULL AND vehicle_status_id NOT IN (SELECT vehicle_status_id FROM vehicle_statuses)
UNION ALL SELECT feed_file, line_no, 'service_mode_id', service_mode_id FROM good
  WHERE service_mode_id IS NOT NULL AND service_mode_id NOT IN (SELECT service_mode_id FROM service_mode)
UNION ALL SELECT feed_file, line_no, 'city_id', city_id FROM good
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities)
