SELECT v.vehicle_id, v.brand_id, v.line_id, l.brand_id AS line_brand_id
FROM vehicles v JOIN lines_name l ON v.line_id = l.line_id
WHERE v.brand_id IS DISTINCT FROM l.brand_id
