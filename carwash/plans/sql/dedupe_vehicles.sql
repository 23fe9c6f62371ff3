SELECT DISTINCT * FROM vehicles
