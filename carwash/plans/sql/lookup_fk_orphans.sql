SELECT 'lines_name' AS table_name, line_id AS row_id, 'brand_id' AS fk_column, brand_id AS fk_value
FROM lines_name WHERE brand_id NOT IN (SELECT brand_id FROM brands)
UNION ALL
SELECT 'versions', version_id, 'line_id', line_id FROM versions WHERE line_id NOT IN (SELECT line_id FROM lines_name)
