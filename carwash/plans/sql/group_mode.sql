WITH voters AS (
  SELECT v.* FROM vehicles v JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
  WHERE (lower(c.vehicle_class) IN ('car', 'pickup') AND v.num_doors BETWEEN 2 AND 5)
     OR (lower(c.vehicle_class) = 'truck' AND v.num_doors BETWEEN 1 AND 4)),
counted AS (
  SELECT vehicle_class_id, body_type_id, num_doors, count(*) AS n,
         row_number() OVER (PARTITION BY vehicle_class_id, body_type_id ORDER BY count(*) DESC, num_doors) AS rn
  FROM voters GROUP BY vehicle_class_id, body_type_id, num_doors)
SELECT vehicle_class_id, body_type_id, num_doors AS mode_doors, n AS n_rows FROM counted WHERE rn = 1
