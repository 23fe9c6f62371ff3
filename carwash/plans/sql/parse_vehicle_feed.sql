-- @feed_parsed
SELECT feed_file, line_no, vehicle_id, brand_id, line_id, version_id, vehicle_class_id, body_type_id,
       registration_date, plate_number, vehicle_status_id, service_mode_id, city_id, model_year,
       engine_displacement_cc, num_doors
FROM parsed WHERE reason IS NULL
