WITH votes AS (
  SELECT 'lines_name' AS table_name, line_id AS id, brand_id AS parent_id, count(*) AS n
  FROM vehicles WHERE brand_id IN (SELECT brand_id FROM brands) GROUP BY ALL
  UNION ALL
  SELECT 'versions', version_id, line_id, count(*)
  FROM vehicles WHERE line_id IN (SELECT line_id FROM lines_name) GROUP BY ALL),
ids AS (SELECT 'lines_name' AS table_name, line_id AS id FROM lines_name UNION ALL SELECT 'versions', version_id FROM versions)
SELECT table_name, id, first(parent_id ORDER BY n DESC, parent_id) AS parent_id,
       coalesce(sum(n), 0)::BIGINT AS n_votes, coalesce(max(n), 0) AS n_agree
FROM ids LEFT JOIN votes USING (table_name, id) GROUP BY table_name, id
