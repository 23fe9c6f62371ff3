WITH counts AS (
  SELECT vehicle_class, engine_displacement_cc::BIGINT AS v, count(*) AS n
  FROM vehicles JOIN vehicle_classes USING (vehicle_class_id) WHERE engine_displacement_cc IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY vehicle_class ORDER BY v) AS upto, sum(n) OVER (PARTITION BY vehicle_class) AS n_values
  FROM counts),
ends AS (
  SELECT a.vehicle_class, a.v AS low, min(b.v) AS high
  FROM sums a JOIN sums b ON a.vehicle_class = b.vehicle_class AND b.v >= a.v AND 100 * (b.upto - a.upto + a.n) >= 95 * a.n_values
  WHERE a.v > 0 GROUP BY ALL),
best AS (
  SELECT e.* FROM ends e WHERE NOT EXISTS (
    SELECT 1 FROM ends o WHERE o.vehicle_class = e.vehicle_class
      AND (o.high * e.low < e.high * o.low OR o.high * e.low = e.high * o.low AND o.low < e.low))),
rules AS (
  SELECT * FROM (VALUES ('car', 800, 3000), ('pickup', 2000, 5000), ('truck', 4000, 15000), ('motorcycle', 80, 1500)) t(name, rule_low, rule_high))
SELECT c.vehicle_class, b.low::INT AS min_cc, b.high::INT AS max_cc, sum(n)::BIGINT AS n_values,
       CASE WHEN b.low IS NOT NULL THEN sum(CASE WHEN v BETWEEN b.low AND b.high THEN 0 ELSE n END) END::BIGINT AS n_outside,
       r.rule_low AS rule_min_cc, r.rule_high AS rule_max_cc,
       CASE WHEN r.name IS NOT NULL THEN sum(CASE WHEN v BETWEEN r.rule_low AND r.rule_high THEN 0 ELSE n END) END::BIGINT AS n_outside_rule
FROM counts c LEFT JOIN best b USING (vehicle_class) LEFT JOIN rules r ON lower(c.vehicle_class) = r.name
GROUP BY c.vehicle_class, b.low, b.high, r.name, r.rule_low, r.rule_high
