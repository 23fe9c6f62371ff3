SELECT 'vehicle_classes' AS table_name, 'vehicle_class' AS column_name, count(*) FILTER (WHERE length(vehicle_class) > 255) AS n_violations FROM vehicle_classes
UNION ALL SELECT 'body_types', 'body_type', count(*) FILTER (WHERE length(body_type) > 255) FROM body_types
UNION ALL SELECT 'cities', 'city_name', count(*) FILTER (WHERE length(city_name) > 255) FROM cities
UNION ALL SELECT 'brands', 'brand_name', count(*) FILTER (WHERE length(brand_name) > 255) FROM brands
UNION ALL SELECT 'lines_name', 'line_name', count(*) FILTER (WHERE length(line_name) > 100) FROM lines_name
UNION ALL SELECT 'versions', 'version_name', count(*) FILTER (WHERE length(version_name) > 100) FROM versions
UNION ALL SELECT 'vehicle_statuses', 'vehicle_status', count(*) FILTER (WHERE length(vehicle_status) > 255) FROM vehicle_statuses
UNION ALL SELECT 'service_mode', 'service_mode', count(*) FILTER (WHERE length(service_mode) > 255) FROM service_mode
UNION ALL SELECT 'vehicles', 'plate_number', count(*) FILTER (WHERE length(plate_number) > 20) FROM vehicles
