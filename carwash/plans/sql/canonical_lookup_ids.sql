WITH l AS (
  SELECT 'brands' AS table_name, brand_id AS id, brand_name AS name FROM brands
  UNION ALL SELECT 'body_types', body_type_id, body_type FROM body_types
  UNION ALL SELECT 'cities', city_id, city_name FROM cities
  UNION ALL SELECT 'vehicle_classes', vehicle_class_id, vehicle_class FROM vehicle_classes
  UNION ALL SELECT 'vehicle_statuses', vehicle_status_id, vehicle_status FROM vehicle_statuses
  UNION ALL SELECT 'service_mode', service_mode_id, service_mode FROM service_mode)
SELECT table_name, id, name,
       min(id) OVER (PARTITION BY table_name, lower(strip_accents(regexp_replace(name, '^\s+|\s+$', '', 'g')))) AS canonical_id
FROM l
