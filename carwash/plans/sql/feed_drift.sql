-- @feed_parsed
, own AS (
  SELECT feed_file, 'engine_displacement_cc' AS measure, engine_displacement_cc AS v FROM parsed WHERE reason IS NULL
  UNION ALL SELECT feed_file, 'num_doors', num_doors FROM parsed WHERE reason IS NULL
  UNION ALL SELECT feed_file, 'age', year(registration_date) - model_year FROM parsed WHERE reason IS NULL),
known AS (
  SELECT 'engine_displacement_cc' AS measure, engine_displacement_cc AS v FROM vehicles
  UNION ALL SELECT 'num_doors', num_doors FROM vehicles
  UNION ALL SELECT 'age', year(registration_date) - model_year FROM vehicles),
points AS (
  SELECT DISTINCT measure, v FROM (SELECT measure, v FROM own UNION ALL SELECT measure, v FROM known) WHERE v IS NOT NULL),
known_below AS (
  SELECT p.measure, p.v, sum(coalesce(k.n, 0)) OVER (PARTITION BY p.measure ORDER BY p.v) AS below,
         sum(coalesce(k.n, 0)) OVER (PARTITION BY p.measure) AS m
  FROM points p LEFT JOIN (SELECT measure, v, count(*) AS n FROM known GROUP BY ALL) k ON p.measure = k.measure AND p.v = k.v),
groups AS (
  SELECT feed_file, measure, count(v) AS n_values FROM own GROUP BY ALL HAVING count(v) > 0),
own_below AS (
  SELECT g.feed_file, g.measure, g.n_values, k.below, k.m,
         sum(coalesce(o.n, 0)) OVER (PARTITION BY g.feed_file, g.measure ORDER BY k.v) AS own_below
  FROM groups g JOIN known_below k ON g.measure = k.measure
  LEFT JOIN (SELECT feed_file, measure, v, count(*) AS n FROM own GROUP BY ALL) o
    ON o.feed_file = g.feed_file AND o.measure = g.measure AND o.v = k.v
  WHERE k.m > 0),
distances AS (
  SELECT feed_file, measure, n_values, m, max(abs(own_below / n_values - below / m)) AS distance FROM own_below GROUP BY ALL)
SELECT feed_file, measure, n_values, distance, distance > 1.63 * sqrt(1 / n_values + 1 / m) AS drifted FROM distances
