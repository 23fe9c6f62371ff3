-- Feed data lines parsed as CTEs ending in `parsed`: feed_file, line_no,
-- line, the 14 typed registry columns (NULL when malformed) and reason
-- (NULL when well-formed, else the first failed check).
feed_text AS (
  SELECT feed_file, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM vehicle_feed WHERE line_no > 1),
tok AS (
  SELECT *,
    length(t) - length(replace(t, '"', '')) AS n_quotes,
    regexp_matches(t, '^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){13}$') AS structured,
    list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') WHEN x = '' THEN NULL ELSE x END) AS v
  FROM feed_text),
fields AS (
  SELECT feed_file, line_no, line, n_quotes, structured, len(v) AS n_fields,
    v[1] AS s1, v[2] AS s2, v[3] AS s3, v[4] AS s4, v[5] AS s5, v[6] AS s6, v[7] AS s7, v[8] AS s8,
    v[9] AS s9, v[10] AS s10, v[11] AS s11, v[12] AS s12, v[13] AS s13, v[14] AS s14
  FROM tok),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(s1, '^-?[0-9]+$') THEN TRY_CAST(s1 AS BIGINT) END AS t1,
    CASE WHEN regexp_matches(s2, '^-?[0-9]+$') THEN TRY_CAST(s2 AS BIGINT) END AS t2,
    CASE WHEN regexp_matches(s3, '^-?[0-9]+$') THEN TRY_CAST(s3 AS BIGINT) END AS t3,
    CASE WHEN regexp_matches(s4, '^-?[0-9]+$') THEN TRY_CAST(s4 AS BIGINT) END AS t4,
    CASE WHEN regexp_matches(s5, '^-?[0-9]+$') THEN TRY_CAST(s5 AS BIGINT) END AS t5,
    CASE WHEN regexp_matches(s6, '^-?[0-9]+$') THEN TRY_CAST(s6 AS BIGINT) END AS t6,
    CASE WHEN regexp_matches(s7, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(s7 AS DATE) END AS t7,
    CASE WHEN regexp_matches(s9, '^-?[0-9]+$') THEN TRY_CAST(s9 AS BIGINT) END AS t9,
    CASE WHEN regexp_matches(s10, '^-?[0-9]+$') THEN TRY_CAST(s10 AS BIGINT) END AS t10,
    CASE WHEN regexp_matches(s11, '^-?[0-9]+$') THEN TRY_CAST(s11 AS BIGINT) END AS t11,
    CASE WHEN regexp_matches(s12, '^-?[0-9]+$') THEN TRY_CAST(s12 AS INTEGER) END AS t12,
    CASE WHEN regexp_matches(s13, '^-?[0-9]+$') THEN TRY_CAST(s13 AS INTEGER) END AS t13,
    CASE WHEN regexp_matches(s14, '^-?[0-9]+$') THEN TRY_CAST(s14 AS INTEGER) END AS t14
  FROM fields),
judged AS (
  SELECT *,
    CASE WHEN n_quotes % 2 = 1 THEN 'unbalanced_quote'
         WHEN n_fields <> 14 THEN 'field_count:' || n_fields
         WHEN NOT structured THEN 'bad_quoting'
         WHEN s1 IS NULL OR s1 = '' THEN 'missing_vehicle_id'
         WHEN s1 IS NOT NULL AND t1 IS NULL THEN 'bad_integer:vehicle_id'
         WHEN s2 IS NOT NULL AND t2 IS NULL THEN 'bad_integer:brand_id'
         WHEN s3 IS NOT NULL AND t3 IS NULL THEN 'bad_integer:line_id'
         WHEN s4 IS NOT NULL AND t4 IS NULL THEN 'bad_integer:version_id'
         WHEN s5 IS NOT NULL AND t5 IS NULL THEN 'bad_integer:vehicle_class_id'
         WHEN s6 IS NOT NULL AND t6 IS NULL THEN 'bad_integer:body_type_id'
         WHEN s7 IS NULL OR s7 = '' THEN 'missing_registration_date'
         WHEN s7 IS NOT NULL AND t7 IS NULL THEN 'bad_date'
         WHEN s9 IS NOT NULL AND t9 IS NULL THEN 'bad_integer:vehicle_status_id'
         WHEN s10 IS NOT NULL AND t10 IS NULL THEN 'bad_integer:service_mode_id'
         WHEN s11 IS NOT NULL AND t11 IS NULL THEN 'bad_integer:city_id'
         WHEN s12 IS NOT NULL AND t12 IS NULL THEN 'bad_integer:model_year'
         WHEN s13 IS NOT NULL AND t13 IS NULL THEN 'bad_integer:engine_displacement_cc'
         WHEN s14 IS NOT NULL AND t14 IS NULL THEN 'bad_integer:num_doors'
    END AS reason
  FROM typed),
parsed AS (
  SELECT feed_file, line_no, line,
    CASE WHEN reason IS NULL THEN t1 END AS vehicle_id,
    CASE WHEN reason IS NULL THEN t2 END AS brand_id,
    CASE WHEN reason IS NULL THEN t3 END AS line_id,
    CASE WHEN reason IS NULL THEN t4 END AS version_id,
    CASE WHEN reason IS NULL THEN t5 END AS vehicle_class_id,
    CASE WHEN reason IS NULL THEN t6 END AS body_type_id,
    CASE WHEN reason IS NULL THEN t7 END AS registration_date,
    CASE WHEN reason IS NULL THEN s8 END AS plate_number,
    CASE WHEN reason IS NULL THEN t9 END AS vehicle_status_id,
    CASE WHEN reason IS NULL THEN t10 END AS service_mode_id,
    CASE WHEN reason IS NULL THEN t11 END AS city_id,
    CASE WHEN reason IS NULL THEN t12 END AS model_year,
    CASE WHEN reason IS NULL THEN t13 END AS engine_displacement_cc,
    CASE WHEN reason IS NULL THEN t14 END AS num_doors,
    reason
  FROM judged)
