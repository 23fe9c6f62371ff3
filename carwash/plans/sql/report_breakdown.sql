SELECT 'brand' AS dimension, b.brand_name AS label, count(*) AS n_rows
FROM vehicles v LEFT JOIN brands b ON v.brand_id = b.brand_id GROUP BY b.brand_name
UNION ALL
SELECT 'class', c.vehicle_class, count(*) FROM vehicles v LEFT JOIN vehicle_classes c ON v.vehicle_class_id = c.vehicle_class_id
GROUP BY c.vehicle_class
UNION ALL
SELECT 'city', ci.city_name, count(*) FROM vehicles v LEFT JOIN cities ci ON v.city_id = ci.city_id GROUP BY ci.city_name
