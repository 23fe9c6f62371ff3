WITH voters AS (
  SELECT v.* FROM vehicles v JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
  WHERE (lower(c.vehicle_class) IN ('car', 'pickup') AND v.num_doors BETWEEN 2 AND 5)
     OR (lower(c.vehicle_class) = 'truck' AND v.num_doors BETWEEN 1 AND 4)),
counted AS (
  SELECT vehicle_class_id, body_type_id, num_doors, count(*) AS n,
         row_number() OVER (PARTITION BY vehicle_class_id, body_type_id ORDER BY count(*) DESC, num_doors) AS rn
  FROM voters GROUP BY vehicle_class_id, body_type_id, num_doors),
src AS (SELECT vehicle_class_id, body_type_id, num_doors AS mode_doors FROM counted WHERE rn = 1)
SELECT v.vehicle_id, v.brand_id, v.line_id, v.version_id, v.vehicle_class_id, v.body_type_id, v.registration_date,
       v.plate_number, v.vehicle_status_id, v.service_mode_id, v.city_id, v.model_year, v.engine_displacement_cc,
       CAST(coalesce(v.num_doors, s.mode_doors) AS INTEGER) AS num_doors
FROM vehicles v LEFT JOIN src s ON v.vehicle_class_id = s.vehicle_class_id AND v.body_type_id = s.body_type_id
