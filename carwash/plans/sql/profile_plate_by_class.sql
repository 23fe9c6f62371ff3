SELECT c.vehicle_class,
       CAST(min(strlen(upper(regexp_replace(v.plate_number, '[^A-Za-z0-9]', '', 'g')))) AS INTEGER) AS min_len,
       CAST(max(strlen(upper(regexp_replace(v.plate_number, '[^A-Za-z0-9]', '', 'g')))) AS INTEGER) AS max_len
FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
GROUP BY c.vehicle_class
