-- Cleaning learns from the registry and cleans the registry.
stat_rows AS (SELECT * FROM vehicles),
clean_rows AS (SELECT CAST(NULL AS VARCHAR) AS feed_file, CAST(NULL AS INTEGER) AS line_no, * FROM vehicles)
