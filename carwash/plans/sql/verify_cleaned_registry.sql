-- @registry_rows cleaning_audit
SELECT c.vehicle_class, count(*) AS n_rows, min(f.num_doors) AS min_doors, max(f.num_doors) AS max_doors,
       CAST(min(strlen(f.plate_number)) AS INTEGER) AS min_plate_bytes,
       CAST(max(strlen(f.plate_number)) AS INTEGER) AS max_plate_bytes
FROM flagged f LEFT JOIN vehicle_classes c ON f.vehicle_class_id = c.vehicle_class_id
GROUP BY c.vehicle_class
