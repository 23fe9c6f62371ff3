-- @feed_parsed
, good AS (
  SELECT p.*, c.vehicle_class FROM parsed p LEFT JOIN vehicle_classes c ON p.vehicle_class_id = c.vehicle_class_id
  WHERE p.reason IS NULL),
flags AS (
  SELECT feed_file,
    CASE WHEN lower(vehicle_class) = 'motorcycle' THEN num_doors IS NULL OR num_doors <> 0
         WHEN lower(vehicle_class) IN ('car', 'pickup') THEN NOT coalesce(num_doors BETWEEN 2 AND 5, false)
         WHEN lower(vehicle_class) = 'truck' THEN NOT coalesce(num_doors BETWEEN 1 AND 4, false)
         ELSE false END AS bad_doors,
    (model_year IS NOT NULL AND (abs(model_year - year(registration_date)) > 2 OR model_year > 2026)) AS suspect_year,
    (brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands))
    OR (line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM lines_name))
    OR (version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM versions))
    OR (vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes))
    OR (body_type_id IS NOT NULL AND body_type_id NOT IN (SELECT body_type_id FROM body_types))
    OR (vehicle_status_id IS NOT NULL AND vehicle_status_id NOT IN (SELECT vehicle_status_id FROM vehicle_statuses))
    OR (service_mode_id IS NOT NULL AND service_mode_id NOT IN (SELECT service_mode_id FROM service_mode))
    OR (city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities)) AS orphan
  FROM good)
SELECT feed_file, count(*) AS n_rows, count(*) FILTER (WHERE bad_doors) AS n_bad_doors,
       count(*) FILTER (WHERE suspect_year) AS n_suspect_year, count(*) FILTER (WHERE orphan) AS n_orphan
FROM flags GROUP BY feed_file
