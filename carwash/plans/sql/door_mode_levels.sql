-- @registry_rows cleaning_audit
, l1 AS (
  SELECT brand_id, line_id, version_id, body_type_id, num_doors, count(*) AS n,
         row_number() OVER (PARTITION BY brand_id, line_id, version_id, body_type_id ORDER BY count(*) DESC, num_doors) AS rn
  FROM donors GROUP BY brand_id, line_id, version_id, body_type_id, num_doors),
l2 AS (
  SELECT vehicle_class_id, body_type_id, num_doors, count(*) AS n,
         row_number() OVER (PARTITION BY vehicle_class_id, body_type_id ORDER BY count(*) DESC, num_doors) AS rn
  FROM donors GROUP BY vehicle_class_id, body_type_id, num_doors),
l3 AS (
  SELECT vehicle_class_id, num_doors, count(*) AS n,
         row_number() OVER (PARTITION BY vehicle_class_id ORDER BY count(*) DESC, num_doors) AS rn
  FROM donors GROUP BY vehicle_class_id, num_doors)
SELECT 'level_1' AS level, brand_id, line_id, version_id, body_type_id, CAST(NULL AS BIGINT) AS vehicle_class_id,
       num_doors AS mode_doors, n AS n_rows FROM l1 WHERE rn = 1
UNION ALL
SELECT 'level_2', NULL, NULL, NULL, body_type_id, vehicle_class_id, num_doors, n FROM l2 WHERE rn = 1
UNION ALL
SELECT 'level_3', NULL, NULL, NULL, NULL, vehicle_class_id, num_doors, n FROM l3 WHERE rn = 1
