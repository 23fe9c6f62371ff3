WITH class_names AS (
  SELECT vehicle_class_id, first_value(vehicle_class) OVER (
    PARTITION BY lower(strip_accents(vehicle_class)) ORDER BY vehicle_class_id) AS vehicle_class
  FROM vehicle_classes),
brand_names AS (
  SELECT brand_id, first_value(brand_name) OVER (
    PARTITION BY lower(strip_accents(brand_name)) ORDER BY brand_id) AS brand_name
  FROM brands),
line_names AS (
  SELECT line_id, first_value(line_name) OVER (
    PARTITION BY lower(strip_accents(line_name)) ORDER BY line_id) AS line_name
  FROM lines_name),
counts AS (
  SELECT vehicle_class, brand_name, line_name, engine_displacement_cc, count(*) AS num_records
  FROM vehicles JOIN class_names USING (vehicle_class_id) JOIN brand_names USING (brand_id) JOIN line_names USING (line_id)
  GROUP BY ALL),
groups AS (
  SELECT *, sum(num_records) OVER (PARTITION BY vehicle_class, brand_name, line_name) AS n FROM counts)
SELECT vehicle_class, brand_name, line_name, engine_displacement_cc, num_records,
       (((20000 * num_records + n) // (2 * n)) / 100.0)::DOUBLE AS pct_in_group
FROM groups
ORDER BY vehicle_class, brand_name, line_name, num_records DESC, engine_displacement_cc NULLS FIRST
