WITH names AS (
  SELECT 'brands' AS table_name, brand_id AS id, brand_name AS name FROM brands
  UNION ALL SELECT 'lines_name', line_id, line_name FROM lines_name
  UNION ALL SELECT 'body_types', body_type_id, body_type FROM body_types
  UNION ALL SELECT 'cities', city_id, city_name FROM cities
  UNION ALL SELECT 'vehicle_classes', vehicle_class_id, vehicle_class FROM vehicle_classes
  UNION ALL SELECT 'vehicle_statuses', vehicle_status_id, vehicle_status FROM vehicle_statuses
  UNION ALL SELECT 'service_mode', service_mode_id, service_mode FROM service_mode),
plain AS (
  SELECT *, lower(strip_accents(trim(name))) AS plain FROM names),
counts AS (
  SELECT 'brands' AS table_name, brand_id AS id, count(*) AS n FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'lines_name', line_id, count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'body_types', body_type_id, count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'cities', city_id, count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'vehicle_classes', vehicle_class_id, count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'vehicle_statuses', vehicle_status_id, count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT 'service_mode', service_mode_id, count(*) FROM vehicles GROUP BY ALL)
SELECT a.table_name, a.id AS id_1, b.id AS id_2, a.name AS name_1, b.name AS name_2,
       levenshtein(a.plain, b.plain)::INT AS distance,
       coalesce(ca.n, 0) AS n_rows_1, coalesce(cb.n, 0) AS n_rows_2
FROM plain a JOIN plain b ON a.table_name = b.table_name AND a.id < b.id
LEFT JOIN counts ca ON ca.table_name = a.table_name AND ca.id = a.id
LEFT JOIN counts cb ON cb.table_name = b.table_name AND cb.id = b.id
WHERE levenshtein(a.plain, b.plain) BETWEEN 1 AND least(2, least(length(a.plain), length(b.plain)) // 3)
  AND regexp_replace(a.plain, '[^0-9]', '', 'g') = regexp_replace(b.plain, '[^0-9]', '', 'g')
