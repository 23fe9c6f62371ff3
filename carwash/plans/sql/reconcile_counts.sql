SELECT (SELECT count(*) FROM vehicles) AS original_count, (SELECT count(*) FROM vehicles) AS clean_count
