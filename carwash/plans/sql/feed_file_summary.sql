-- @feed_parsed
, per_file AS (
  SELECT feed_file, count(*) AS n_data_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
         min(registration_date) AS min_reg_date, max(registration_date) AS max_reg_date
  FROM parsed GROUP BY feed_file),
files AS (SELECT DISTINCT feed_file FROM vehicle_feed)
SELECT f.feed_file, coalesce(p.n_data_lines, 0) AS n_data_lines, coalesce(p.n_malformed, 0) AS n_malformed,
       coalesce(p.n_malformed, 0) = 0 AS accepted, p.min_reg_date, p.max_reg_date
FROM files f LEFT JOIN per_file p ON f.feed_file = p.feed_file
