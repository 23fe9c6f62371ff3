WITH o AS (
  SELECT 'brand_id' AS fk_column, brand_id AS fk_value FROM vehicles WHERE brand_id NOT IN (SELECT brand_id FROM brands)
  UNION ALL SELECT 'line_id', line_id FROM vehicles WHERE line_id NOT IN (SELECT line_id FROM lines_name)
  UNION ALL SELECT 'version_id', version_id FROM vehicles WHERE version_id NOT IN (SELECT version_id FROM versions)
  UNION ALL SELECT 'vehicle_class_id', vehicle_class_id FROM vehicles WHERE vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes)
  UNION ALL SELECT 'body_type_id', body_type_id FROM vehicles WHERE body_type_id NOT IN (SELECT body_type_id FROM body_types)
  UNION ALL SELECT 'vehicle_status_id', vehicle_status_id FROM vehicles WHERE vehicle_status_id NOT IN (SELECT vehicle_status_id FROM vehicle_statuses)
  UNION ALL SELECT 'service_mode_id', service_mode_id FROM vehicles WHERE service_mode_id NOT IN (SELECT service_mode_id FROM service_mode)
  UNION ALL SELECT 'city_id', city_id FROM vehicles WHERE city_id NOT IN (SELECT city_id FROM cities)),
cols AS (SELECT * FROM (VALUES ('brand_id'), ('line_id'), ('version_id'), ('vehicle_class_id'), ('body_type_id'),
                               ('vehicle_status_id'), ('service_mode_id'), ('city_id')) t(fk_column))
SELECT c.fk_column, count(o.fk_value) AS n_orphan_rows, count(DISTINCT o.fk_value) AS n_orphan_values
FROM cols c LEFT JOIN o ON c.fk_column = o.fk_column GROUP BY c.fk_column
