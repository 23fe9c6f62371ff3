-- @feed_parsed
, good AS (SELECT feed_file, line_no, vehicle_id FROM parsed WHERE reason IS NULL)
SELECT feed_file, line_no, vehicle_id, 'registry' AS conflict FROM good
WHERE vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT feed_file, line_no, vehicle_id, 'feed' FROM good
WHERE vehicle_id IN (SELECT vehicle_id FROM good GROUP BY vehicle_id HAVING count(*) > 1)
