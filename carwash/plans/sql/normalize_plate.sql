SELECT vehicle_id, plate_number, upper(regexp_replace(plate_number, '[^A-Za-z0-9]', '', 'g')) AS plate_normalized
FROM vehicles
