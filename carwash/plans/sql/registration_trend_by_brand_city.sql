WITH n AS (
  SELECT brand_name, city_name, date_trunc('month', registration_date)::DATE AS month, count(*) AS n
  FROM vehicles LEFT JOIN brands USING (brand_id) LEFT JOIN cities USING (city_id) GROUP BY ALL),
months AS (
  SELECT brand_name, city_name, month FROM n
  UNION SELECT brand_name, city_name, (month + INTERVAL 1 MONTH)::DATE FROM n),
pairs AS (
  SELECT m.*, coalesce(a.n, 0) AS n_rows, coalesce(b.n, 0) AS before
  FROM months m
  LEFT JOIN n a ON a.brand_name IS NOT DISTINCT FROM m.brand_name AND a.city_name IS NOT DISTINCT FROM m.city_name AND a.month = m.month
  LEFT JOIN n b ON b.brand_name IS NOT DISTINCT FROM m.brand_name AND b.city_name IS NOT DISTINCT FROM m.city_name
    AND b.month = (m.month - INTERVAL 1 MONTH)::DATE
  WHERE m.month <= (SELECT max(month) FROM n))
SELECT brand_name, city_name, month, n_rows, n_rows - before AS change,
       CASE WHEN before > 0 THEN sign(n_rows - before) * ((abs(n_rows - before) * 20000 + before) // (2 * before)) / 100.0 END::DOUBLE AS pct_change
FROM pairs
