-- @feed_parsed
, good AS (SELECT feed_file, date_trunc('month', registration_date)::DATE AS month FROM parsed WHERE reason IS NULL),
files AS (SELECT feed_file, max(month) AS file_month, min(month) AS first_month, count(*) AS n_rows FROM good GROUP BY feed_file)
SELECT f.feed_file, f.n_rows, f.file_month,
       (SELECT count(*) FROM good g WHERE g.feed_file = f.feed_file AND g.month < f.file_month) AS n_late,
       CAST(date_diff('month', f.first_month, f.file_month) AS INTEGER) AS max_months_late
FROM files f
