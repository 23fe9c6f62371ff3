WITH brands_ids AS (SELECT brand_id, min(brand_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(brand_name, '^\s+|\s+$', '', 'g')))) AS remains FROM brands),
body_types_ids AS (SELECT body_type_id, min(body_type_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(body_type, '^\s+|\s+$', '', 'g')))) AS remains FROM body_types),
cities_ids AS (SELECT city_id, min(city_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(city_name, '^\s+|\s+$', '', 'g')))) AS remains FROM cities),
vehicle_classes_ids AS (SELECT vehicle_class_id, min(vehicle_class_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(vehicle_class, '^\s+|\s+$', '', 'g')))) AS remains FROM vehicle_classes),
vehicle_statuses_ids AS (SELECT vehicle_status_id, min(vehicle_status_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(vehicle_status, '^\s+|\s+$', '', 'g')))) AS remains FROM vehicle_statuses),
service_mode_ids AS (SELECT service_mode_id, min(service_mode_id) OVER (PARTITION BY lower(strip_accents(regexp_replace(service_mode, '^\s+|\s+$', '', 'g')))) AS remains FROM service_mode)
SELECT v.vehicle_id,
  coalesce(brands_ids.remains, v.brand_id) AS brand_id,
  v.line_id,
  v.version_id,
  coalesce(vehicle_classes_ids.remains, v.vehicle_class_id) AS vehicle_class_id,
  coalesce(body_types_ids.remains, v.body_type_id) AS body_type_id,
  v.registration_date,
  v.plate_number,
  coalesce(vehicle_statuses_ids.remains, v.vehicle_status_id) AS vehicle_status_id,
  coalesce(service_mode_ids.remains, v.service_mode_id) AS service_mode_id,
  coalesce(cities_ids.remains, v.city_id) AS city_id,
  v.model_year,
  v.engine_displacement_cc,
  v.num_doors
FROM vehicles v
LEFT JOIN brands_ids ON brands_ids.brand_id = v.brand_id
LEFT JOIN body_types_ids ON body_types_ids.body_type_id = v.body_type_id
LEFT JOIN cities_ids ON cities_ids.city_id = v.city_id
LEFT JOIN vehicle_classes_ids ON vehicle_classes_ids.vehicle_class_id = v.vehicle_class_id
LEFT JOIN vehicle_statuses_ids ON vehicle_statuses_ids.vehicle_status_id = v.vehicle_status_id
LEFT JOIN service_mode_ids ON service_mode_ids.service_mode_id = v.service_mode_id
