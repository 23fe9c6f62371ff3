-- Every key, null, width and foreign key check of the nine registry tables.
SELECT 'vehicle_classes' AS table_name, 'primary_key' AS "check", 'vehicle_class_id' AS column_name,
       count(*) FILTER (WHERE vehicle_class_id IS NULL OR vehicle_class_id IN (SELECT vehicle_class_id FROM vehicle_classes GROUP BY vehicle_class_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM vehicle_classes
UNION ALL
SELECT 'vehicle_classes', 'not_null', 'vehicle_class_id', count(*) FILTER (WHERE vehicle_class_id IS NULL), count(*) FROM vehicle_classes
UNION ALL
SELECT 'vehicle_classes', 'not_null', 'vehicle_class', count(*) FILTER (WHERE vehicle_class IS NULL), count(*) FROM vehicle_classes
UNION ALL
SELECT 'vehicle_classes', 'max_length', 'vehicle_class', count(*) FILTER (WHERE length(vehicle_class) > 255), count(*) FROM vehicle_classes
UNION ALL
SELECT 'body_types' AS table_name, 'primary_key' AS "check", 'body_type_id' AS column_name,
       count(*) FILTER (WHERE body_type_id IS NULL OR body_type_id IN (SELECT body_type_id FROM body_types GROUP BY body_type_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM body_types
UNION ALL
SELECT 'body_types', 'not_null', 'body_type_id', count(*) FILTER (WHERE body_type_id IS NULL), count(*) FROM body_types
UNION ALL
SELECT 'body_types', 'not_null', 'body_type', count(*) FILTER (WHERE body_type IS NULL), count(*) FROM body_types
UNION ALL
SELECT 'body_types', 'max_length', 'body_type', count(*) FILTER (WHERE length(body_type) > 255), count(*) FROM body_types
UNION ALL
SELECT 'cities' AS table_name, 'primary_key' AS "check", 'city_id' AS column_name,
       count(*) FILTER (WHERE city_id IS NULL OR city_id IN (SELECT city_id FROM cities GROUP BY city_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM cities
UNION ALL
SELECT 'cities', 'not_null', 'city_id', count(*) FILTER (WHERE city_id IS NULL), count(*) FROM cities
UNION ALL
SELECT 'cities', 'not_null', 'city_name', count(*) FILTER (WHERE city_name IS NULL), count(*) FROM cities
UNION ALL
SELECT 'cities', 'max_length', 'city_name', count(*) FILTER (WHERE length(city_name) > 255), count(*) FROM cities
UNION ALL
SELECT 'brands' AS table_name, 'primary_key' AS "check", 'brand_id' AS column_name,
       count(*) FILTER (WHERE brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands GROUP BY brand_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM brands
UNION ALL
SELECT 'brands', 'not_null', 'brand_id', count(*) FILTER (WHERE brand_id IS NULL), count(*) FROM brands
UNION ALL
SELECT 'brands', 'not_null', 'brand_name', count(*) FILTER (WHERE brand_name IS NULL), count(*) FROM brands
UNION ALL
SELECT 'brands', 'max_length', 'brand_name', count(*) FILTER (WHERE length(brand_name) > 255), count(*) FROM brands
UNION ALL
SELECT 'lines_name' AS table_name, 'primary_key' AS "check", 'line_id' AS column_name,
       count(*) FILTER (WHERE line_id IS NULL OR line_id IN (SELECT line_id FROM lines_name GROUP BY line_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM lines_name
UNION ALL
SELECT 'lines_name', 'not_null', 'line_id', count(*) FILTER (WHERE line_id IS NULL), count(*) FROM lines_name
UNION ALL
SELECT 'lines_name', 'not_null', 'brand_id', count(*) FILTER (WHERE brand_id IS NULL), count(*) FROM lines_name
UNION ALL
SELECT 'lines_name', 'not_null', 'line_name', count(*) FILTER (WHERE line_name IS NULL), count(*) FROM lines_name
UNION ALL
SELECT 'lines_name', 'max_length', 'line_name', count(*) FILTER (WHERE length(line_name) > 100), count(*) FROM lines_name
UNION ALL
SELECT 'lines_name', 'foreign_key', 'brand_id',
       count(*) FILTER (WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)), count(*) FROM lines_name
UNION ALL
SELECT 'versions' AS table_name, 'primary_key' AS "check", 'version_id' AS column_name,
       count(*) FILTER (WHERE version_id IS NULL OR version_id IN (SELECT version_id FROM versions GROUP BY version_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM versions
UNION ALL
SELECT 'versions', 'not_null', 'version_id', count(*) FILTER (WHERE version_id IS NULL), count(*) FROM versions
UNION ALL
SELECT 'versions', 'not_null', 'line_id', count(*) FILTER (WHERE line_id IS NULL), count(*) FROM versions
UNION ALL
SELECT 'versions', 'not_null', 'version_name', count(*) FILTER (WHERE version_name IS NULL), count(*) FROM versions
UNION ALL
SELECT 'versions', 'max_length', 'version_name', count(*) FILTER (WHERE length(version_name) > 100), count(*) FROM versions
UNION ALL
SELECT 'versions', 'foreign_key', 'line_id',
       count(*) FILTER (WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM lines_name WHERE line_id IS NOT NULL)), count(*) FROM versions
UNION ALL
SELECT 'vehicle_statuses' AS table_name, 'primary_key' AS "check", 'vehicle_status_id' AS column_name,
       count(*) FILTER (WHERE vehicle_status_id IS NULL OR vehicle_status_id IN (SELECT vehicle_status_id FROM vehicle_statuses GROUP BY vehicle_status_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM vehicle_statuses
UNION ALL
SELECT 'vehicle_statuses', 'not_null', 'vehicle_status_id', count(*) FILTER (WHERE vehicle_status_id IS NULL), count(*) FROM vehicle_statuses
UNION ALL
SELECT 'vehicle_statuses', 'not_null', 'vehicle_status', count(*) FILTER (WHERE vehicle_status IS NULL), count(*) FROM vehicle_statuses
UNION ALL
SELECT 'vehicle_statuses', 'max_length', 'vehicle_status', count(*) FILTER (WHERE length(vehicle_status) > 255), count(*) FROM vehicle_statuses
UNION ALL
SELECT 'service_mode' AS table_name, 'primary_key' AS "check", 'service_mode_id' AS column_name,
       count(*) FILTER (WHERE service_mode_id IS NULL OR service_mode_id IN (SELECT service_mode_id FROM service_mode GROUP BY service_mode_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM service_mode
UNION ALL
SELECT 'service_mode', 'not_null', 'service_mode_id', count(*) FILTER (WHERE service_mode_id IS NULL), count(*) FROM service_mode
UNION ALL
SELECT 'service_mode', 'not_null', 'service_mode', count(*) FILTER (WHERE service_mode IS NULL), count(*) FROM service_mode
UNION ALL
SELECT 'service_mode', 'max_length', 'service_mode', count(*) FILTER (WHERE length(service_mode) > 255), count(*) FROM service_mode
UNION ALL
SELECT 'vehicles' AS table_name, 'primary_key' AS "check", 'vehicle_id' AS column_name,
       count(*) FILTER (WHERE vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1)) AS n_violations,
       count(*) AS n_rows FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'brand_id', count(*) FILTER (WHERE brand_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'line_id', count(*) FILTER (WHERE line_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'version_id', count(*) FILTER (WHERE version_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'vehicle_class_id', count(*) FILTER (WHERE vehicle_class_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'body_type_id', count(*) FILTER (WHERE body_type_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'registration_date', count(*) FILTER (WHERE registration_date IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'plate_number', count(*) FILTER (WHERE plate_number IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'vehicle_status_id', count(*) FILTER (WHERE vehicle_status_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'service_mode_id', count(*) FILTER (WHERE service_mode_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'city_id', count(*) FILTER (WHERE city_id IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'model_year', count(*) FILTER (WHERE model_year IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'engine_displacement_cc', count(*) FILTER (WHERE engine_displacement_cc IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'not_null', 'num_doors', count(*) FILTER (WHERE num_doors IS NULL), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'max_length', 'plate_number', count(*) FILTER (WHERE length(plate_number) > 20), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'brand_id',
       count(*) FILTER (WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'line_id',
       count(*) FILTER (WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM lines_name WHERE line_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'version_id',
       count(*) FILTER (WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM versions WHERE version_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'vehicle_class_id',
       count(*) FILTER (WHERE vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes WHERE vehicle_class_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'body_type_id',
       count(*) FILTER (WHERE body_type_id IS NOT NULL AND body_type_id NOT IN (SELECT body_type_id FROM body_types WHERE body_type_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'vehicle_status_id',
       count(*) FILTER (WHERE vehicle_status_id IS NOT NULL AND vehicle_status_id NOT IN (SELECT vehicle_status_id FROM vehicle_statuses WHERE vehicle_status_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'service_mode_id',
       count(*) FILTER (WHERE service_mode_id IS NOT NULL AND service_mode_id NOT IN (SELECT service_mode_id FROM service_mode WHERE service_mode_id IS NOT NULL)), count(*) FROM vehicles
UNION ALL
SELECT 'vehicles', 'foreign_key', 'city_id',
       count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)), count(*) FROM vehicles
