WITH p AS (
  SELECT v.vehicle_id, c.vehicle_class, v.plate_number,
         upper(regexp_replace(v.plate_number, '[^A-Za-z0-9]', '', 'g')) AS plate_normalized
  FROM vehicles v JOIN vehicle_classes c USING (vehicle_class_id) WHERE v.plate_number IS NOT NULL)
SELECT * FROM p
WHERE NOT regexp_full_match(plate_normalized,
  CASE WHEN lower(vehicle_class) = 'motorcycle' THEN '[A-Z]{3}[0-9]{2}[A-Z]' ELSE '[A-Z]{3}[0-9]{3}' END)
