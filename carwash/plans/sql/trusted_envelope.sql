SELECT vehicle_class_id, brand_id, line_id, version_id, min(model_year) AS min_year, max(model_year) AS max_year
FROM vehicles
WHERE vehicle_class_id IN (SELECT vehicle_class_id FROM vehicle_classes) AND model_year = year(registration_date)
GROUP BY vehicle_class_id, brand_id, line_id, version_id
