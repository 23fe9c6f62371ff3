WITH p AS (
  SELECT upper(regexp_replace(plate_number, '[^A-Za-z0-9]', '', 'g')) AS plate_normalized, vehicle_id FROM vehicles
  WHERE vehicle_id IS NOT NULL AND plate_number IS NOT NULL)
SELECT plate_normalized, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_rows
FROM p WHERE plate_normalized <> '' GROUP BY plate_normalized HAVING count(DISTINCT vehicle_id) >= 2
