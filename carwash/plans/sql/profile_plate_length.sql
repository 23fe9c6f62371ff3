SELECT CAST(min(strlen(plate_number)) AS INTEGER) AS min_len, CAST(max(strlen(plate_number)) AS INTEGER) AS max_len
FROM vehicles
