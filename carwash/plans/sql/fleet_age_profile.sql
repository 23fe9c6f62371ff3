-- @registry_rows cleaning_audit
, aged AS (
  SELECT c.vehicle_class, ci.city_name, f.model_year_invalid_after AS suspect,
         CASE WHEN NOT f.model_year_invalid_after THEN 2025 - f.model_year END AS age
  FROM flagged f
  LEFT JOIN vehicle_classes c ON f.vehicle_class_id = c.vehicle_class_id
  LEFT JOIN cities ci ON f.city_id = ci.city_id),
grouped AS (
  SELECT vehicle_class, city_name, count(*) AS n_rows, count(age) AS n_with_year,
         count(*) FILTER (WHERE suspect) AS n_suspect_year,
         sum(age) AS age_sum, count(*) FILTER (WHERE age > 10) AS n_old
  FROM aged GROUP BY vehicle_class, city_name)
SELECT vehicle_class, city_name, n_rows, n_with_year, n_suspect_year,
       CASE WHEN n_with_year > 0
            THEN (floor((200 * age_sum + n_with_year)::DECIMAL(38, 0) / (2 * n_with_year)) / 100.0)::DOUBLE END AS mean_age,
       n_old,
       CASE WHEN n_with_year > 0 THEN ((20000 * n_old + n_with_year) // (2 * n_with_year)) / 100.0 END::DOUBLE AS pct_old
FROM grouped
