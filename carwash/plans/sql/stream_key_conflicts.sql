-- @feed_parsed
SELECT vehicle_id, vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) AS in_registry
FROM parsed WHERE reason IS NULL
GROUP BY vehicle_id
HAVING count(*) > 1 OR vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
