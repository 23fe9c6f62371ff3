-- @feed_parsed
, rejected AS (SELECT DISTINCT feed_file FROM parsed WHERE reason IS NOT NULL)
SELECT vehicle_id, brand_id, line_id, version_id, vehicle_class_id, body_type_id, registration_date,
       plate_number, vehicle_status_id, service_mode_id, city_id, model_year, engine_displacement_cc, num_doors
FROM vehicles
UNION ALL
SELECT vehicle_id, brand_id, line_id, version_id, vehicle_class_id, body_type_id, registration_date,
       plate_number, vehicle_status_id, service_mode_id, city_id, model_year, engine_displacement_cc, num_doors
FROM parsed WHERE feed_file NOT IN (SELECT feed_file FROM rejected)
