-- @feed_parsed
, files AS (
  SELECT feed_file FROM parsed GROUP BY feed_file HAVING count(reason) = 0),
loaded AS (
  SELECT * FROM vehicles
  UNION ALL SELECT vehicle_id, brand_id, line_id, version_id, vehicle_class_id, body_type_id, registration_date, plate_number,
    vehicle_status_id, service_mode_id, city_id, model_year, engine_displacement_cc, num_doors
  FROM parsed WHERE feed_file IN (SELECT feed_file FROM files)),
chosen AS (
  SELECT * FROM loaded WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, registration_date ORDER BY
    brand_id NULLS LAST, line_id NULLS LAST, version_id NULLS LAST, vehicle_class_id NULLS LAST, body_type_id NULLS LAST,
    plate_number NULLS LAST, vehicle_status_id NULLS LAST, service_mode_id NULLS LAST, city_id NULLS LAST,
    model_year NULLS LAST, engine_displacement_cc NULLS LAST, num_doors NULLS LAST) = 1)
SELECT *, (lead(registration_date) OVER (PARTITION BY vehicle_id ORDER BY registration_date) - 1)::DATE AS valid_to FROM chosen
