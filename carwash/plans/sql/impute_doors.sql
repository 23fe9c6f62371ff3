-- @registry_rows cleaning_audit
SELECT vehicle_id, brand_id, line_id, version_id, vehicle_class_id, body_type_id, registration_date,
       raw_plate_number AS plate_number, vehicle_status_id, service_mode_id, city_id,
       raw_model_year AS model_year, raw_engine_displacement_cc AS engine_displacement_cc, num_doors, doors_action
FROM flagged
