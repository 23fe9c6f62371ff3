UNPIVOT (
  SELECT count(*) FILTER (WHERE vehicle_id IS NULL) AS vehicle_id,
         count(*) FILTER (WHERE brand_id IS NULL) AS brand_id,
         count(*) FILTER (WHERE line_id IS NULL) AS line_id,
         count(*) FILTER (WHERE version_id IS NULL) AS version_id,
         count(*) FILTER (WHERE vehicle_class_id IS NULL) AS vehicle_class_id,
         count(*) FILTER (WHERE body_type_id IS NULL) AS body_type_id,
         count(*) FILTER (WHERE registration_date IS NULL) AS registration_date,
         count(*) FILTER (WHERE plate_number IS NULL) AS plate_number,
         count(*) FILTER (WHERE vehicle_status_id IS NULL) AS vehicle_status_id,
         count(*) FILTER (WHERE service_mode_id IS NULL) AS service_mode_id,
         count(*) FILTER (WHERE city_id IS NULL) AS city_id,
         count(*) FILTER (WHERE model_year IS NULL) AS model_year,
         count(*) FILTER (WHERE engine_displacement_cc IS NULL) AS engine_displacement_cc,
         count(*) FILTER (WHERE num_doors IS NULL) AS num_doors
  FROM vehicles)
ON COLUMNS(*) INTO NAME column_name VALUE n_violations
